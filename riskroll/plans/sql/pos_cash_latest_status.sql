with m as (
  select SK_ID_PREV, min(SK_ID_CURR) as SK_ID_CURR, max(MONTHS_BALANCE) as last_month
  from pos_cash_balance group by SK_ID_PREV
)
select m.SK_ID_PREV, m.SK_ID_CURR, m.last_month,
       coalesce(list_sort(list_distinct(list(p.NAME_CONTRACT_STATUS) filter (where p.NAME_CONTRACT_STATUS is not null))), []) as statuses
from m join pos_cash_balance p on p.SK_ID_PREV = m.SK_ID_PREV and p.MONTHS_BALANCE = m.last_month
group by m.SK_ID_PREV, m.SK_ID_CURR, m.last_month
