with t as (select * from read_parquet('{dir}/bureau_balance.parquet', file_row_number = true)),
d as (select STATUS, row_number() over (order by min(file_row_number)) - 1 as code from t group by STATUS),
l as (select SK_ID_BUREAU, count(*) as n_lines, max(case when MONTHS_BALANCE >= -3 then 1 else 0 end) as fresh,
             max(case when d.code > 2 then 1 else 0 end) as dpd
      from t left join d using (STATUS) group by SK_ID_BUREAU)
select b.SK_ID_BUREAU, b.SK_ID_CURR, coalesce(l.n_lines, 0) as n_lines,
       cast(l.fresh as integer) as HAS_FRESH_INSTALLMENT, cast(l.dpd as integer) as HAS_DPDs
from read_parquet('{dir}/bureau.parquet') b left join l using (SK_ID_BUREAU)
