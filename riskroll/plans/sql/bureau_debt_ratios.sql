with t as (
  select SK_ID_CURR,
         sum(coalesce(case when isnan(AMT_CREDIT_SUM) then null else AMT_CREDIT_SUM end, 0)) as TOTAL_CREDIT,
         sum(coalesce(case when isnan(AMT_CREDIT_SUM_DEBT) then null else AMT_CREDIT_SUM_DEBT end, 0)) as TOTAL_DEBT,
         sum(coalesce(case when isnan(AMT_CREDIT_SUM_OVERDUE) then null else AMT_CREDIT_SUM_OVERDUE end, 0)) as TOTAL_OVERDUE_DEBT
  from bureau group by SK_ID_CURR
)
select SK_ID_CURR, TOTAL_CREDIT, TOTAL_DEBT, TOTAL_OVERDUE_DEBT,
       case when TOTAL_CREDIT <> 0 then TOTAL_DEBT / TOTAL_CREDIT
            when TOTAL_DEBT > 0 then 'inf'::double when TOTAL_DEBT < 0 then '-inf'::double end as DEBT_CREDIT_RATIO,
       case when TOTAL_DEBT <> 0 then TOTAL_OVERDUE_DEBT / TOTAL_DEBT
            when TOTAL_OVERDUE_DEBT > 0 then 'inf'::double when TOTAL_OVERDUE_DEBT < 0 then '-inf'::double end as OVERDUE_DEBT_RATIO
from t
