with x as (select SK_ID_CURR, case when isnan(EXT_SOURCE_3) then null else EXT_SOURCE_3 end as EXT_SOURCE_3 from application_train),
     b as (select min(EXT_SOURCE_3) as lo, max(EXT_SOURCE_3) as hi from x)
select SK_ID_CURR, EXT_SOURCE_3, case when hi > lo then (EXT_SOURCE_3 - lo) / (hi - lo) end as EXT_SOURCE_3_SCALED
from x, b
