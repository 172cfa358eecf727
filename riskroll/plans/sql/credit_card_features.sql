select SK_ID_CURR,
       avg(coalesce(cast("MONTHS_BALANCE" as double), -99)) as MONTHS_BALANCE,
       avg(coalesce(case when isnan("AMT_BALANCE") then null else "AMT_BALANCE" end, -99)) as AMT_BALANCE,
       avg(coalesce(cast("AMT_CREDIT_LIMIT_ACTUAL" as double), -99)) as AMT_CREDIT_LIMIT_ACTUAL,
       avg(coalesce(case when isnan("AMT_DRAWINGS_ATM_CURRENT") then null else "AMT_DRAWINGS_ATM_CURRENT" end, -99)) as AMT_DRAWINGS_ATM_CURRENT,
       avg(coalesce(case when isnan("AMT_DRAWINGS_CURRENT") then null else "AMT_DRAWINGS_CURRENT" end, -99)) as AMT_DRAWINGS_CURRENT,
       avg(coalesce(case when isnan("AMT_DRAWINGS_POS_CURRENT") then null else "AMT_DRAWINGS_POS_CURRENT" end, -99)) as AMT_DRAWINGS_POS_CURRENT,
       avg(coalesce(case when isnan("AMT_INST_MIN_REGULARITY") then null else "AMT_INST_MIN_REGULARITY" end, -99)) as AMT_INST_MIN_REGULARITY,
       avg(coalesce(case when isnan("AMT_PAYMENT_CURRENT") then null else "AMT_PAYMENT_CURRENT" end, -99)) as AMT_PAYMENT_CURRENT,
       avg(coalesce(case when isnan("AMT_PAYMENT_TOTAL_CURRENT") then null else "AMT_PAYMENT_TOTAL_CURRENT" end, -99)) as AMT_PAYMENT_TOTAL_CURRENT,
       avg(coalesce(case when isnan("AMT_RECEIVABLE_PRINCIPAL") then null else "AMT_RECEIVABLE_PRINCIPAL" end, -99)) as AMT_RECEIVABLE_PRINCIPAL,
       avg(coalesce(case when isnan("AMT_TOTAL_RECEIVABLE") then null else "AMT_TOTAL_RECEIVABLE" end, -99)) as AMT_TOTAL_RECEIVABLE,
       avg(coalesce(case when isnan("CNT_DRAWINGS_ATM_CURRENT") then null else "CNT_DRAWINGS_ATM_CURRENT" end, -99)) as CNT_DRAWINGS_ATM_CURRENT,
       avg(coalesce(cast("CNT_DRAWINGS_CURRENT" as double), -99)) as CNT_DRAWINGS_CURRENT,
       avg(coalesce(case when isnan("CNT_INSTALMENT_MATURE_CUM") then null else "CNT_INSTALMENT_MATURE_CUM" end, -99)) as CNT_INSTALMENT_MATURE_CUM,
       avg(coalesce(cast("SK_DPD" as double), -99)) as SK_DPD,
       avg(coalesce(cast("SK_DPD_DEF" as double), -99)) as SK_DPD_DEF,
       cast(count(distinct NAME_CONTRACT_STATUS) + max(case when NAME_CONTRACT_STATUS is null then 1 else 0 end) as double) as NAME_CONTRACT_STATUS_nunique,
       cast(count(*) as double) as NAME_CONTRACT_STATUS_count
from credit_card_balance group by SK_ID_CURR
