with p as (
  select distinct SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT,
         DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT, RECORDED_AT
  from installments_payments
)
select SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, min(SK_ID_CURR) as SK_ID_CURR,
       min(DAYS_INSTALMENT) as due_day, max(AMT_INSTALMENT) as amount_due,
       sum(coalesce(AMT_PAYMENT, 0)) as amount_paid, count(AMT_PAYMENT) as n_payments,
       min(DAYS_ENTRY_PAYMENT) as first_payment_day, max(DAYS_ENTRY_PAYMENT) as last_payment_day,
       sum(coalesce(AMT_PAYMENT, 0)) >= max(AMT_INSTALMENT) - 0.01 as fully_paid
from p group by SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER
