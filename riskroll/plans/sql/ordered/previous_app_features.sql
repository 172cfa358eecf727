with t as (select * from read_parquet('{dir}/previous_application.parquet', file_row_number = true)),
u as (unpivot (select file_row_number, NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, FLAG_LAST_APPL_PER_CONTRACT, NAME_CASH_LOAN_PURPOSE, NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_CLIENT_TYPE, NAME_GOODS_CATEGORY, CHANNEL_TYPE, NAME_YIELD_GROUP, PRODUCT_COMBINATION from t) on NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, FLAG_LAST_APPL_PER_CONTRACT, NAME_CASH_LOAN_PURPOSE, NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_CLIENT_TYPE, NAME_GOODS_CATEGORY, CHANNEL_TYPE, NAME_YIELD_GROUP, PRODUCT_COMBINATION into name column_name value value),
f as (select column_name, value, min(file_row_number) as first_row from u where value is not null group by all),
d as (select column_name, value, cast(row_number() over (partition by column_name order by first_row) - 1 as integer) as code from f)
select t.SK_ID_CURR, avg(cast(coalesce(d_NAME_CONTRACT_TYPE.code, -1) as double)) as NAME_CONTRACT_TYPE, avg(coalesce(case when isnan(t.AMT_ANNUITY) then null else t.AMT_ANNUITY end, -99)) as AMT_ANNUITY, avg(coalesce(case when isnan(t.AMT_APPLICATION) then null else t.AMT_APPLICATION end, -99)) as AMT_APPLICATION, avg(coalesce(case when isnan(t.AMT_CREDIT) then null else t.AMT_CREDIT end, -99)) as AMT_CREDIT, avg(coalesce(case when isnan(t.AMT_DOWN_PAYMENT) then null else t.AMT_DOWN_PAYMENT end, -99)) as AMT_DOWN_PAYMENT, avg(coalesce(case when isnan(t.AMT_GOODS_PRICE) then null else t.AMT_GOODS_PRICE end, -99)) as AMT_GOODS_PRICE, avg(cast(coalesce(d_WEEKDAY_APPR_PROCESS_START.code, -1) as double)) as WEEKDAY_APPR_PROCESS_START, avg(coalesce(cast(t.HOUR_APPR_PROCESS_START as double), -99)) as HOUR_APPR_PROCESS_START, avg(cast(coalesce(d_FLAG_LAST_APPL_PER_CONTRACT.code, -1) as double)) as FLAG_LAST_APPL_PER_CONTRACT, avg(coalesce(cast(t.NFLAG_LAST_APPL_IN_DAY as double), -99)) as NFLAG_LAST_APPL_IN_DAY, avg(coalesce(case when isnan(t.RATE_DOWN_PAYMENT) then null else t.RATE_DOWN_PAYMENT end, -99)) as RATE_DOWN_PAYMENT, avg(cast(coalesce(d_NAME_CASH_LOAN_PURPOSE.code, -1) as double)) as NAME_CASH_LOAN_PURPOSE, avg(cast(coalesce(d_NAME_CONTRACT_STATUS.code, -1) as double)) as NAME_CONTRACT_STATUS, avg(coalesce(cast(t.DAYS_DECISION as double), -99)) as DAYS_DECISION, avg(cast(coalesce(d_NAME_PAYMENT_TYPE.code, -1) as double)) as NAME_PAYMENT_TYPE, avg(cast(coalesce(d_CODE_REJECT_REASON.code, -1) as double)) as CODE_REJECT_REASON, avg(cast(coalesce(d_NAME_CLIENT_TYPE.code, -1) as double)) as NAME_CLIENT_TYPE, avg(cast(coalesce(d_NAME_GOODS_CATEGORY.code, -1) as double)) as NAME_GOODS_CATEGORY, avg(cast(coalesce(d_CHANNEL_TYPE.code, -1) as double)) as CHANNEL_TYPE, avg(coalesce(cast(t.SELLERPLACE_AREA as double), -99)) as SELLERPLACE_AREA, avg(coalesce(case when isnan(t.CNT_PAYMENT) then null else t.CNT_PAYMENT end, -99)) as CNT_PAYMENT, avg(cast(coalesce(d_NAME_YIELD_GROUP.code, -1) as double)) as NAME_YIELD_GROUP, avg(cast(coalesce(d_PRODUCT_COMBINATION.code, -1) as double)) as PRODUCT_COMBINATION, avg(coalesce(case when isnan(t.DAYS_FIRST_DUE) then null else t.DAYS_FIRST_DUE end, -99)) as DAYS_FIRST_DUE, avg(coalesce(case when isnan(t.DAYS_LAST_DUE) then null else t.DAYS_LAST_DUE end, -99)) as DAYS_LAST_DUE, avg(coalesce(case when isnan(t.DAYS_TERMINATION) then null else t.DAYS_TERMINATION end, -99)) as DAYS_TERMINATION, avg(coalesce(case when isnan(t.NFLAG_INSURED_ON_APPROVAL) then null else t.NFLAG_INSURED_ON_APPROVAL end, -99)) as NFLAG_INSURED_ON_APPROVAL
from t left join (select value, code from d where column_name = 'NAME_CONTRACT_TYPE') d_NAME_CONTRACT_TYPE on d_NAME_CONTRACT_TYPE.value = t.NAME_CONTRACT_TYPE left join (select value, code from d where column_name = 'WEEKDAY_APPR_PROCESS_START') d_WEEKDAY_APPR_PROCESS_START on d_WEEKDAY_APPR_PROCESS_START.value = t.WEEKDAY_APPR_PROCESS_START left join (select value, code from d where column_name = 'FLAG_LAST_APPL_PER_CONTRACT') d_FLAG_LAST_APPL_PER_CONTRACT on d_FLAG_LAST_APPL_PER_CONTRACT.value = t.FLAG_LAST_APPL_PER_CONTRACT left join (select value, code from d where column_name = 'NAME_CASH_LOAN_PURPOSE') d_NAME_CASH_LOAN_PURPOSE on d_NAME_CASH_LOAN_PURPOSE.value = t.NAME_CASH_LOAN_PURPOSE left join (select value, code from d where column_name = 'NAME_CONTRACT_STATUS') d_NAME_CONTRACT_STATUS on d_NAME_CONTRACT_STATUS.value = t.NAME_CONTRACT_STATUS left join (select value, code from d where column_name = 'NAME_PAYMENT_TYPE') d_NAME_PAYMENT_TYPE on d_NAME_PAYMENT_TYPE.value = t.NAME_PAYMENT_TYPE left join (select value, code from d where column_name = 'CODE_REJECT_REASON') d_CODE_REJECT_REASON on d_CODE_REJECT_REASON.value = t.CODE_REJECT_REASON left join (select value, code from d where column_name = 'NAME_CLIENT_TYPE') d_NAME_CLIENT_TYPE on d_NAME_CLIENT_TYPE.value = t.NAME_CLIENT_TYPE left join (select value, code from d where column_name = 'NAME_GOODS_CATEGORY') d_NAME_GOODS_CATEGORY on d_NAME_GOODS_CATEGORY.value = t.NAME_GOODS_CATEGORY left join (select value, code from d where column_name = 'CHANNEL_TYPE') d_CHANNEL_TYPE on d_CHANNEL_TYPE.value = t.CHANNEL_TYPE left join (select value, code from d where column_name = 'NAME_YIELD_GROUP') d_NAME_YIELD_GROUP on d_NAME_YIELD_GROUP.value = t.NAME_YIELD_GROUP left join (select value, code from d where column_name = 'PRODUCT_COMBINATION') d_PRODUCT_COMBINATION on d_PRODUCT_COMBINATION.value = t.PRODUCT_COMBINATION
group by t.SK_ID_CURR
