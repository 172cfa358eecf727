with bal as (select * from read_parquet('{dir}/bureau_balance.parquet', file_row_number = true)),
codes as (select STATUS, row_number() over (order by min(file_row_number)) - 1 as code from bal group by STATUS),
per_loan as (
  select SK_ID_BUREAU, max(case when MONTHS_BALANCE >= -3 then 1 else 0 end) as fresh,
         max(case when c.code > 2 then 1 else 0 end) as dpd
  from bal left join codes c using (STATUS) group by SK_ID_BUREAU
),
b as (select * from read_parquet('{dir}/bureau.parquet')),
gaps as (
  select SK_ID_CURR,
         coalesce(lag(DAYS_CREDIT) over (partition by SK_ID_CURR order by DAYS_CREDIT desc, SK_ID_BUREAU) - DAYS_CREDIT, 0) as gap
  from b
),
gap_stats as (
  select SK_ID_CURR, avg(gap) as DAYS_CREDIT_DIFF, stddev_samp(case when gap <> 0 then gap end) as sd
  from gaps group by SK_ID_CURR
),
agg as (
  select b.SK_ID_CURR,
         avg(coalesce(cast(DAYS_CREDIT as double), -99)) as DAYS_CREDIT,
         avg(coalesce(cast(CREDIT_DAY_OVERDUE as double), -99)) as CREDIT_DAY_OVERDUE,
         avg(coalesce(case when isnan(DAYS_CREDIT_ENDDATE) then null else DAYS_CREDIT_ENDDATE end, -99)) as DAYS_CREDIT_ENDDATE,
         avg(coalesce(case when isnan(DAYS_ENDDATE_FACT) then null else DAYS_ENDDATE_FACT end, -99)) as DAYS_ENDDATE_FACT,
         avg(coalesce(case when isnan(AMT_CREDIT_MAX_OVERDUE) then null else AMT_CREDIT_MAX_OVERDUE end, -99)) as AMT_CREDIT_MAX_OVERDUE,
         avg(coalesce(cast(CNT_CREDIT_PROLONG as double), -99)) as CNT_CREDIT_PROLONG,
         avg(coalesce(case when isnan(AMT_CREDIT_SUM) then null else AMT_CREDIT_SUM end, -99)) as AMT_CREDIT_SUM,
         avg(coalesce(case when isnan(AMT_CREDIT_SUM_DEBT) then null else AMT_CREDIT_SUM_DEBT end, -99)) as AMT_CREDIT_SUM_DEBT,
         avg(coalesce(case when isnan(AMT_CREDIT_SUM_LIMIT) then null else AMT_CREDIT_SUM_LIMIT end, -99)) as AMT_CREDIT_SUM_LIMIT,
         avg(coalesce(case when isnan(AMT_CREDIT_SUM_OVERDUE) then null else AMT_CREDIT_SUM_OVERDUE end, -99)) as AMT_CREDIT_SUM_OVERDUE,
         avg(coalesce(cast(DAYS_CREDIT_UPDATE as double), -99)) as DAYS_CREDIT_UPDATE,
         avg(coalesce(case when isnan(AMT_ANNUITY) then null else AMT_ANNUITY end, -99)) as AMT_ANNUITY,
         cast(count(distinct CREDIT_ACTIVE) + max(case when CREDIT_ACTIVE is null then 1 else 0 end) as double) as CREDIT_ACTIVE_nunique,
         cast(count(distinct CREDIT_CURRENCY) + max(case when CREDIT_CURRENCY is null then 1 else 0 end) as double) as CREDIT_CURRENCY_nunique,
         cast(count(distinct CREDIT_TYPE) + max(case when CREDIT_TYPE is null then 1 else 0 end) as double) as CREDIT_TYPE_nunique,
         cast(count(*) as double) as entries_in,
         cast(count(*) filter (where CREDIT_ACTIVE = 'Active') as double) as amt_active_credits,
         sum(coalesce(case when isnan(AMT_CREDIT_SUM) then null else AMT_CREDIT_SUM end, 0)) as tc, sum(coalesce(case when isnan(AMT_CREDIT_SUM_DEBT) then null else AMT_CREDIT_SUM_DEBT end, 0)) as td, sum(coalesce(case when isnan(AMT_CREDIT_SUM_OVERDUE) then null else AMT_CREDIT_SUM_OVERDUE end, 0)) as tod,
         avg(coalesce(cast(p.fresh as double), -99)) as HAS_FRESH_INSTALLMENT,
         avg(coalesce(cast(p.dpd as double), -99)) as HAS_DPDs
  from b left join per_loan p using (SK_ID_BUREAU) group by b.SK_ID_CURR
)
select agg.SK_ID_CURR, DAYS_CREDIT, CREDIT_DAY_OVERDUE, DAYS_CREDIT_ENDDATE, DAYS_ENDDATE_FACT, AMT_CREDIT_MAX_OVERDUE, CNT_CREDIT_PROLONG, AMT_CREDIT_SUM, AMT_CREDIT_SUM_DEBT, AMT_CREDIT_SUM_LIMIT, AMT_CREDIT_SUM_OVERDUE, DAYS_CREDIT_UPDATE, AMT_ANNUITY, CREDIT_ACTIVE_nunique, CREDIT_CURRENCY_nunique, CREDIT_TYPE_nunique,
       entries_in, amt_active_credits, g.DAYS_CREDIT_DIFF, coalesce(g.sd, -99) as DAYS_CREDIT_DIFF_STD,
       case when tc <> 0 then td / tc when td > 0 then 'inf'::double when td < 0 then '-inf'::double else -99 end as DEBT_CREDIT_RATIO,
       case when td <> 0 then tod / td when tod > 0 then 'inf'::double when tod < 0 then '-inf'::double else -99 end as OVERDUE_DEBT_RATIO,
       HAS_FRESH_INSTALLMENT, HAS_DPDs
from agg join gap_stats g using (SK_ID_CURR)
