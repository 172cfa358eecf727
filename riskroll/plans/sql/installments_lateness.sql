with p as (
  select distinct SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT,
         DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT, RECORDED_AT
  from installments_payments
), i as (
  select SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, max(AMT_INSTALMENT) as due
  from p group by all
), a as (
  select SK_ID_CURR, count(*) as n_payments,
         count(*) filter (where DAYS_ENTRY_PAYMENT is null) as n_missed,
         count(*) filter (where DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) as n_late,
         max(case when DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT then DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT end) as max_days_late,
         sum(coalesce(AMT_PAYMENT, 0)) as total_paid
  from p group by SK_ID_CURR
)
select a.*, (select sum(due) from i where i.SK_ID_CURR = a.SK_ID_CURR) as total_due from a
