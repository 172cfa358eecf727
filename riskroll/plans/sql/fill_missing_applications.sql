select coalesce(SK_ID_CURR, -99) as SK_ID_CURR,
       coalesce(TARGET, -99) as TARGET,
       NAME_CONTRACT_TYPE,
       CODE_GENDER,
       FLAG_OWN_CAR,
       FLAG_OWN_REALTY,
       coalesce(CNT_CHILDREN, -99) as CNT_CHILDREN,
       coalesce(case when isnan(AMT_INCOME_TOTAL) then null else AMT_INCOME_TOTAL end, -99) as AMT_INCOME_TOTAL,
       coalesce(case when isnan(AMT_CREDIT) then null else AMT_CREDIT end, -99) as AMT_CREDIT,
       coalesce(case when isnan(AMT_ANNUITY) then null else AMT_ANNUITY end, -99) as AMT_ANNUITY,
       coalesce(case when isnan(AMT_GOODS_PRICE) then null else AMT_GOODS_PRICE end, -99) as AMT_GOODS_PRICE,
       NAME_TYPE_SUITE,
       NAME_INCOME_TYPE,
       NAME_EDUCATION_TYPE,
       NAME_FAMILY_STATUS,
       NAME_HOUSING_TYPE,
       coalesce(case when isnan(REGION_POPULATION_RELATIVE) then null else REGION_POPULATION_RELATIVE end, -99) as REGION_POPULATION_RELATIVE,
       coalesce(DAYS_BIRTH, -99) as DAYS_BIRTH,
       coalesce(DAYS_EMPLOYED, -99) as DAYS_EMPLOYED,
       coalesce(case when isnan(DAYS_REGISTRATION) then null else DAYS_REGISTRATION end, -99) as DAYS_REGISTRATION,
       coalesce(DAYS_ID_PUBLISH, -99) as DAYS_ID_PUBLISH,
       coalesce(case when isnan(OWN_CAR_AGE) then null else OWN_CAR_AGE end, -99) as OWN_CAR_AGE,
       OCCUPATION_TYPE,
       coalesce(case when isnan(CNT_FAM_MEMBERS) then null else CNT_FAM_MEMBERS end, -99) as CNT_FAM_MEMBERS,
       coalesce(REGION_RATING_CLIENT, -99) as REGION_RATING_CLIENT,
       WEEKDAY_APPR_PROCESS_START,
       coalesce(HOUR_APPR_PROCESS_START, -99) as HOUR_APPR_PROCESS_START,
       ORGANIZATION_TYPE,
       coalesce(case when isnan(EXT_SOURCE_1) then null else EXT_SOURCE_1 end, -99) as EXT_SOURCE_1,
       coalesce(case when isnan(EXT_SOURCE_2) then null else EXT_SOURCE_2 end, -99) as EXT_SOURCE_2,
       coalesce(case when isnan(EXT_SOURCE_3) then null else EXT_SOURCE_3 end, -99) as EXT_SOURCE_3,
       coalesce(case when isnan(APARTMENTS_AVG) then null else APARTMENTS_AVG end, -99) as APARTMENTS_AVG,
       EMERGENCYSTATE_MODE,
       coalesce(case when isnan(OBS_30_CNT_SOCIAL_CIRCLE) then null else OBS_30_CNT_SOCIAL_CIRCLE end, -99) as OBS_30_CNT_SOCIAL_CIRCLE,
       coalesce(case when isnan(DEF_30_CNT_SOCIAL_CIRCLE) then null else DEF_30_CNT_SOCIAL_CIRCLE end, -99) as DEF_30_CNT_SOCIAL_CIRCLE,
       coalesce(case when isnan(DAYS_LAST_PHONE_CHANGE) then null else DAYS_LAST_PHONE_CHANGE end, -99) as DAYS_LAST_PHONE_CHANGE,
       coalesce(FLAG_DOCUMENT_3, -99) as FLAG_DOCUMENT_3,
       coalesce(case when isnan(AMT_REQ_CREDIT_BUREAU_YEAR) then null else AMT_REQ_CREDIT_BUREAU_YEAR end, -99) as AMT_REQ_CREDIT_BUREAU_YEAR
from application_train
