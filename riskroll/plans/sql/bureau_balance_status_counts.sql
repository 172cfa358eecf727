select SK_ID_BUREAU, count(*) as n_lines,
       count(*) filter (where STATUS = 'C') as n_status_C,
       count(*) filter (where STATUS = 'X') as n_status_X,
       count(*) filter (where STATUS = '0') as n_status_0,
       count(*) filter (where STATUS = '1') as n_status_1,
       count(*) filter (where STATUS = '2') as n_status_2,
       count(*) filter (where STATUS = '3') as n_status_3,
       count(*) filter (where STATUS = '4') as n_status_4,
       count(*) filter (where STATUS = '5') as n_status_5,
       count(*) filter (where STATUS is null or STATUS not in ('C', 'X', '0', '1', '2', '3', '4', '5')) as n_status_other,
       min(MONTHS_BALANCE) as first_month, max(MONTHS_BALANCE) as last_month
from bureau_balance group by SK_ID_BUREAU
