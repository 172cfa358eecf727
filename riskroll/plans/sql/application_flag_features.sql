with a as (
  select SK_ID_CURR, AMT_CREDIT, AMT_ANNUITY, HOUR_APPR_PROCESS_START, OCCUPATION_TYPE from application_train
  union all
  select SK_ID_CURR, AMT_CREDIT, AMT_ANNUITY, HOUR_APPR_PROCESS_START, OCCUPATION_TYPE from application_test
)
select SK_ID_CURR,
       coalesce(power(case when isnan(AMT_CREDIT) then null else AMT_CREDIT end, 2), 0)
         + coalesce(power(case when isnan(AMT_ANNUITY) then null else AMT_ANNUITY end, 2), 0) as CREDIT_ANNUITY_SQ,
       HOUR_APPR_PROCESS_START < 13 as APPLIED_BEFORE_1PM,
       coalesce(lower(trim(OCCUPATION_TYPE, ' ')) = 'low-skill laborers', false) as LOW_SKILL_OCCUPATION
from a
