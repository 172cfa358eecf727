with keys as (
  select 'application_train' as table_name, 'SK_ID_CURR' as column_name, SK_ID_CURR as k from application_train
  union all select 'application_test', 'SK_ID_CURR', SK_ID_CURR from application_test
  union all select 'bureau', 'SK_ID_CURR', SK_ID_CURR from bureau
  union all select 'bureau', 'SK_ID_BUREAU', SK_ID_BUREAU from bureau
  union all select 'bureau_balance', 'SK_ID_BUREAU', SK_ID_BUREAU from bureau_balance
  union all select 'previous_application', 'SK_ID_CURR', SK_ID_CURR from previous_application
  union all select 'previous_application', 'SK_ID_PREV', SK_ID_PREV from previous_application
  union all select 'pos_cash_balance', 'SK_ID_CURR', SK_ID_CURR from pos_cash_balance
  union all select 'pos_cash_balance', 'SK_ID_PREV', SK_ID_PREV from pos_cash_balance
  union all select 'credit_card_balance', 'SK_ID_CURR', SK_ID_CURR from credit_card_balance
  union all select 'credit_card_balance', 'SK_ID_PREV', SK_ID_PREV from credit_card_balance
  union all select 'installments_payments', 'SK_ID_CURR', SK_ID_CURR from installments_payments
  union all select 'installments_payments', 'SK_ID_PREV', SK_ID_PREV from installments_payments
), totals as (select table_name, count(*) / count(distinct column_name) as rows_in_table from keys group by table_name),
counts as (
  select table_name, column_name, k as key_value, count(*) as n_rows from keys where k is not null group by all
), ranked as (
  select *, row_number() over (partition by table_name, column_name order by n_rows desc, key_value) as rank from counts
)
select r.table_name, r.column_name, cast(r.rank as integer) as rank, r.key_value, r.n_rows, r.n_rows / t.rows_in_table as share
from ranked r join totals t using (table_name) where r.rank <= 5
