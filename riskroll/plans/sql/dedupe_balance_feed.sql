select SK_ID_BUREAU, MONTHS_BALANCE, STATUS, count(*) as n_copies
from bureau_balance group by SK_ID_BUREAU, MONTHS_BALANCE, STATUS
