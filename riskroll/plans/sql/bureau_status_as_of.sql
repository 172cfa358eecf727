with m as (
  select SK_ID_BUREAU, max(MONTHS_BALANCE) as asof_month from bureau_balance
  where MONTHS_BALANCE <= -12 group by SK_ID_BUREAU
)
select m.SK_ID_BUREAU, m.asof_month, list_sort(list_distinct(list(b.STATUS))) as statuses
from m join bureau_balance b on b.SK_ID_BUREAU = m.SK_ID_BUREAU and b.MONTHS_BALANCE = m.asof_month
group by m.SK_ID_BUREAU, m.asof_month
