with t as (select * from read_parquet('{dir}/application_train.parquet', file_row_number = true)),
u as (unpivot (select file_row_number, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE from t) on NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE into name column_name value value),
f as (select column_name, value, min(file_row_number) as first_row from u where value is not null group by all),
d as (select column_name, value, cast(row_number() over (partition by column_name order by first_row) - 1 as integer) as code from f),
x as (select * from read_parquet('{dir}/application_test.parquet'))
select x.SK_ID_CURR, coalesce(d_NAME_CONTRACT_TYPE.code, -1) as NAME_CONTRACT_TYPE, coalesce(d_CODE_GENDER.code, -1) as CODE_GENDER, coalesce(d_FLAG_OWN_CAR.code, -1) as FLAG_OWN_CAR, coalesce(d_FLAG_OWN_REALTY.code, -1) as FLAG_OWN_REALTY, x.CNT_CHILDREN, x.AMT_INCOME_TOTAL, x.AMT_CREDIT, x.AMT_ANNUITY, x.AMT_GOODS_PRICE, coalesce(d_NAME_TYPE_SUITE.code, -1) as NAME_TYPE_SUITE, coalesce(d_NAME_INCOME_TYPE.code, -1) as NAME_INCOME_TYPE, coalesce(d_NAME_EDUCATION_TYPE.code, -1) as NAME_EDUCATION_TYPE, coalesce(d_NAME_FAMILY_STATUS.code, -1) as NAME_FAMILY_STATUS, coalesce(d_NAME_HOUSING_TYPE.code, -1) as NAME_HOUSING_TYPE, x.REGION_POPULATION_RELATIVE, x.DAYS_BIRTH, x.DAYS_EMPLOYED, x.DAYS_REGISTRATION, x.DAYS_ID_PUBLISH, x.OWN_CAR_AGE, coalesce(d_OCCUPATION_TYPE.code, -1) as OCCUPATION_TYPE, x.CNT_FAM_MEMBERS, x.REGION_RATING_CLIENT, coalesce(d_WEEKDAY_APPR_PROCESS_START.code, -1) as WEEKDAY_APPR_PROCESS_START, x.HOUR_APPR_PROCESS_START, coalesce(d_ORGANIZATION_TYPE.code, -1) as ORGANIZATION_TYPE, x.EXT_SOURCE_1, x.EXT_SOURCE_2, x.EXT_SOURCE_3, x.APARTMENTS_AVG, coalesce(d_EMERGENCYSTATE_MODE.code, -1) as EMERGENCYSTATE_MODE, x.OBS_30_CNT_SOCIAL_CIRCLE, x.DEF_30_CNT_SOCIAL_CIRCLE, x.DAYS_LAST_PHONE_CHANGE, x.FLAG_DOCUMENT_3, x.AMT_REQ_CREDIT_BUREAU_YEAR
from x left join (select value, code from d where column_name = 'NAME_CONTRACT_TYPE') d_NAME_CONTRACT_TYPE on d_NAME_CONTRACT_TYPE.value = x.NAME_CONTRACT_TYPE left join (select value, code from d where column_name = 'CODE_GENDER') d_CODE_GENDER on d_CODE_GENDER.value = x.CODE_GENDER left join (select value, code from d where column_name = 'FLAG_OWN_CAR') d_FLAG_OWN_CAR on d_FLAG_OWN_CAR.value = x.FLAG_OWN_CAR left join (select value, code from d where column_name = 'FLAG_OWN_REALTY') d_FLAG_OWN_REALTY on d_FLAG_OWN_REALTY.value = x.FLAG_OWN_REALTY left join (select value, code from d where column_name = 'NAME_TYPE_SUITE') d_NAME_TYPE_SUITE on d_NAME_TYPE_SUITE.value = x.NAME_TYPE_SUITE left join (select value, code from d where column_name = 'NAME_INCOME_TYPE') d_NAME_INCOME_TYPE on d_NAME_INCOME_TYPE.value = x.NAME_INCOME_TYPE left join (select value, code from d where column_name = 'NAME_EDUCATION_TYPE') d_NAME_EDUCATION_TYPE on d_NAME_EDUCATION_TYPE.value = x.NAME_EDUCATION_TYPE left join (select value, code from d where column_name = 'NAME_FAMILY_STATUS') d_NAME_FAMILY_STATUS on d_NAME_FAMILY_STATUS.value = x.NAME_FAMILY_STATUS left join (select value, code from d where column_name = 'NAME_HOUSING_TYPE') d_NAME_HOUSING_TYPE on d_NAME_HOUSING_TYPE.value = x.NAME_HOUSING_TYPE left join (select value, code from d where column_name = 'OCCUPATION_TYPE') d_OCCUPATION_TYPE on d_OCCUPATION_TYPE.value = x.OCCUPATION_TYPE left join (select value, code from d where column_name = 'WEEKDAY_APPR_PROCESS_START') d_WEEKDAY_APPR_PROCESS_START on d_WEEKDAY_APPR_PROCESS_START.value = x.WEEKDAY_APPR_PROCESS_START left join (select value, code from d where column_name = 'ORGANIZATION_TYPE') d_ORGANIZATION_TYPE on d_ORGANIZATION_TYPE.value = x.ORGANIZATION_TYPE left join (select value, code from d where column_name = 'EMERGENCYSTATE_MODE') d_EMERGENCYSTATE_MODE on d_EMERGENCYSTATE_MODE.value = x.EMERGENCYSTATE_MODE
