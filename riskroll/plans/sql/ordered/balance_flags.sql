with t as (select * from read_parquet('{dir}/bureau_balance.parquet', file_row_number = true)),
d as (select STATUS, row_number() over (order by min(file_row_number)) - 1 as code from t group by STATUS)
select SK_ID_BUREAU, MONTHS_BALANCE, STATUS, cast(d.code as integer) as STATUS_CODE,
       coalesce(MONTHS_BALANCE >= -3, false) as IS_FRESH_INSTALLMENT, coalesce(d.code > 2, false) as IS_DPD
from t left join d using (STATUS)
