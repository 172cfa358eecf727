with apps as (
  select SK_ID_CURR, true as is_train from application_train
  union all select SK_ID_CURR, false from application_test
), bb as (
  select b.SK_ID_CURR, count(*) as n from (select distinct SK_ID_BUREAU, SK_ID_CURR from bureau) b
  join bureau_balance l on l.SK_ID_BUREAU = b.SK_ID_BUREAU group by b.SK_ID_CURR
)
select a.SK_ID_CURR, a.is_train,
  coalesce((select count(*) from bureau t where t.SK_ID_CURR = a.SK_ID_CURR), 0) as n_bureau,
  coalesce((select n from bb where bb.SK_ID_CURR = a.SK_ID_CURR), 0) as n_bureau_balance,
  coalesce((select count(*) from previous_application t where t.SK_ID_CURR = a.SK_ID_CURR), 0) as n_previous,
  coalesce((select count(*) from pos_cash_balance t where t.SK_ID_CURR = a.SK_ID_CURR), 0) as n_pos_cash,
  coalesce((select count(*) from credit_card_balance t where t.SK_ID_CURR = a.SK_ID_CURR), 0) as n_credit_card,
  coalesce((select count(*) from installments_payments t where t.SK_ID_CURR = a.SK_ID_CURR), 0) as n_installments
from apps a
