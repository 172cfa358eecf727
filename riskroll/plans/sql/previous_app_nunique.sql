select SK_ID_CURR,
       avg(coalesce(case when isnan("AMT_ANNUITY") then null else "AMT_ANNUITY" end, -99)) as AMT_ANNUITY,
       avg(coalesce(case when isnan("AMT_APPLICATION") then null else "AMT_APPLICATION" end, -99)) as AMT_APPLICATION,
       avg(coalesce(case when isnan("AMT_CREDIT") then null else "AMT_CREDIT" end, -99)) as AMT_CREDIT,
       avg(coalesce(case when isnan("AMT_DOWN_PAYMENT") then null else "AMT_DOWN_PAYMENT" end, -99)) as AMT_DOWN_PAYMENT,
       avg(coalesce(case when isnan("AMT_GOODS_PRICE") then null else "AMT_GOODS_PRICE" end, -99)) as AMT_GOODS_PRICE,
       avg(coalesce(cast("HOUR_APPR_PROCESS_START" as double), -99)) as HOUR_APPR_PROCESS_START,
       avg(coalesce(cast("NFLAG_LAST_APPL_IN_DAY" as double), -99)) as NFLAG_LAST_APPL_IN_DAY,
       avg(coalesce(case when isnan("RATE_DOWN_PAYMENT") then null else "RATE_DOWN_PAYMENT" end, -99)) as RATE_DOWN_PAYMENT,
       avg(coalesce(cast("DAYS_DECISION" as double), -99)) as DAYS_DECISION,
       avg(coalesce(cast("SELLERPLACE_AREA" as double), -99)) as SELLERPLACE_AREA,
       avg(coalesce(case when isnan("CNT_PAYMENT") then null else "CNT_PAYMENT" end, -99)) as CNT_PAYMENT,
       avg(coalesce(case when isnan("DAYS_FIRST_DUE") then null else "DAYS_FIRST_DUE" end, -99)) as DAYS_FIRST_DUE,
       avg(coalesce(case when isnan("DAYS_LAST_DUE") then null else "DAYS_LAST_DUE" end, -99)) as DAYS_LAST_DUE,
       avg(coalesce(case when isnan("DAYS_TERMINATION") then null else "DAYS_TERMINATION" end, -99)) as DAYS_TERMINATION,
       avg(coalesce(case when isnan("NFLAG_INSURED_ON_APPROVAL") then null else "NFLAG_INSURED_ON_APPROVAL" end, -99)) as NFLAG_INSURED_ON_APPROVAL,
       cast(count(distinct NAME_CONTRACT_TYPE) as double) as NUNIQUE_NAME_CONTRACT_TYPE,
       cast(count(distinct WEEKDAY_APPR_PROCESS_START) as double) as NUNIQUE_WEEKDAY_APPR_PROCESS_START,
       cast(count(distinct FLAG_LAST_APPL_PER_CONTRACT) as double) as NUNIQUE_FLAG_LAST_APPL_PER_CONTRACT,
       cast(count(distinct NAME_CASH_LOAN_PURPOSE) as double) as NUNIQUE_NAME_CASH_LOAN_PURPOSE,
       cast(count(distinct NAME_CONTRACT_STATUS) as double) as NUNIQUE_NAME_CONTRACT_STATUS,
       cast(count(distinct NAME_PAYMENT_TYPE) as double) as NUNIQUE_NAME_PAYMENT_TYPE,
       cast(count(distinct CODE_REJECT_REASON) as double) as NUNIQUE_CODE_REJECT_REASON,
       cast(count(distinct NAME_CLIENT_TYPE) as double) as NUNIQUE_NAME_CLIENT_TYPE,
       cast(count(distinct NAME_GOODS_CATEGORY) as double) as NUNIQUE_NAME_GOODS_CATEGORY,
       cast(count(distinct CHANNEL_TYPE) as double) as NUNIQUE_CHANNEL_TYPE,
       cast(count(distinct NAME_YIELD_GROUP) as double) as NUNIQUE_NAME_YIELD_GROUP,
       cast(count(distinct PRODUCT_COMBINATION) as double) as NUNIQUE_PRODUCT_COMBINATION
from previous_application group by SK_ID_CURR
