with m as (
  select SK_ID_CURR, max(DAYS_DECISION) as last_decision_day,
         count(*) filter (where DAYS_DECISION >= -365) as n_decisions_last_year
  from previous_application group by SK_ID_CURR
)
select m.SK_ID_CURR, m.last_decision_day, m.n_decisions_last_year,
       list_sort(list_distinct(list(p.NAME_CONTRACT_STATUS))) as last_statuses
from m join previous_application p on p.SK_ID_CURR = m.SK_ID_CURR and p.DAYS_DECISION = m.last_decision_day
group by m.SK_ID_CURR, m.last_decision_day, m.n_decisions_last_year
