with o as (
  select SK_ID_CURR, CREDIT_ACTIVE,
         coalesce(lag(DAYS_CREDIT) over (partition by SK_ID_CURR order by DAYS_CREDIT desc, SK_ID_BUREAU) - DAYS_CREDIT, 0) as gap
  from bureau
)
select SK_ID_CURR, count(*) as entries_in,
       count(*) filter (where CREDIT_ACTIVE = 'Active') as amt_active_credits,
       stddev_samp(case when gap <> 0 then gap end) as DAYS_CREDIT_DIFF_STD
from o group by SK_ID_CURR
