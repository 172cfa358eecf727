select NAME_CONTRACT_STATUS, SK_DPD > 0 as has_dpd,
       grouping(NAME_CONTRACT_STATUS) = 1 as all_statuses, grouping(SK_DPD > 0) = 1 as all_dpd,
       count(*) as n_rows, cast(sum(SK_DPD) as bigint) as sum_dpd
from pos_cash_balance group by cube (NAME_CONTRACT_STATUS, SK_DPD > 0)
