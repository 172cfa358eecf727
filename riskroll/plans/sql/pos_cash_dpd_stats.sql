with d as (select distinct * from pos_cash_balance)
select SK_ID_CURR, count(*) as n_months, count(*) filter (where SK_DPD > 0) as n_dpd,
       (count(*) filter (where SK_DPD > 0)) / count(*) as share_dpd,
       cast(max(SK_DPD) as integer) as max_dpd, cast(max(SK_DPD_DEF) as integer) as max_dpd_def
from d group by SK_ID_CURR
