with o as (
  select SK_ID_CURR, SK_ID_BUREAU, DAYS_CREDIT,
         row_number() over (partition by SK_ID_CURR order by DAYS_CREDIT desc, SK_ID_BUREAU) as loan_order,
         lag(DAYS_CREDIT) over (partition by SK_ID_CURR order by DAYS_CREDIT desc, SK_ID_BUREAU) as prev_day
  from bureau
)
select SK_ID_CURR, SK_ID_BUREAU, DAYS_CREDIT, cast(loan_order as integer) as loan_order,
       cast(coalesce(prev_day - DAYS_CREDIT, 0) as integer) as DAYS_CREDIT_DIFF
from o
