with t as (
  select SK_ID_CURR, sum(coalesce(case when isnan(AMT_CREDIT_SUM_DEBT) then null else AMT_CREDIT_SUM_DEBT end, 0)) as total_debt,
         count(*) as n_loans
  from bureau group by SK_ID_CURR
)
select cast(row_number() over (order by total_debt desc, SK_ID_CURR) as integer) as rank, SK_ID_CURR, total_debt, n_loans
from t order by total_debt desc, SK_ID_CURR limit 100
