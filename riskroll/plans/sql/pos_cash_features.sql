select SK_ID_CURR,
       avg(coalesce(cast(MONTHS_BALANCE as double), -99)) as MONTHS_BALANCE,
       avg(coalesce(case when isnan(CNT_INSTALMENT) then null else CNT_INSTALMENT end, -99)) as CNT_INSTALMENT,
       avg(coalesce(case when isnan(CNT_INSTALMENT_FUTURE) then null else CNT_INSTALMENT_FUTURE end, -99)) as CNT_INSTALMENT_FUTURE,
       avg(coalesce(cast(SK_DPD as double), -99)) as SK_DPD,
       avg(coalesce(cast(SK_DPD_DEF as double), -99)) as SK_DPD_DEF,
       cast(count(*) as double) as NAME_CONTRACT_STATUS_count,
       cast(count(distinct NAME_CONTRACT_STATUS) + max(case when NAME_CONTRACT_STATUS is null then 1 else 0 end) as double) as NAME_CONTRACT_STATUS_nunique
from pos_cash_balance group by SK_ID_CURR
