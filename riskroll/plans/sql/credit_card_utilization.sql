with d as (select distinct * from credit_card_balance)
select SK_ID_CURR, count(*) as n_months,
       count(*) filter (where AMT_CREDIT_LIMIT_ACTUAL > 0) as n_limited,
       avg(case when AMT_CREDIT_LIMIT_ACTUAL > 0 then AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL end) as mean_utilization,
       max(case when AMT_CREDIT_LIMIT_ACTUAL > 0 then AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL end) as max_utilization,
       count(*) filter (where AMT_CREDIT_LIMIT_ACTUAL > 0 and AMT_BALANCE > AMT_CREDIT_LIMIT_ACTUAL) as n_over_limit
from d group by SK_ID_CURR
