select SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_INCOME_TOTAL,
       (rank() over w + count(*) over (partition by NAME_CONTRACT_TYPE, AMT_INCOME_TOTAL) - 1 + rank() over w) / 2.0 as income_rank
from application_train
window w as (partition by NAME_CONTRACT_TYPE order by AMT_INCOME_TOTAL)
