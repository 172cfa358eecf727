with apps as (select SK_ID_CURR as k from application_train union select SK_ID_CURR from application_test),
rel as (
  select 'bureau.SK_ID_CURR -> applications.SK_ID_CURR' as relation, 1 as o, SK_ID_CURR as k from bureau
  union all select 'previous_application.SK_ID_CURR -> applications.SK_ID_CURR', 2, SK_ID_CURR from previous_application
  union all select 'pos_cash_balance.SK_ID_CURR -> applications.SK_ID_CURR', 3, SK_ID_CURR from pos_cash_balance
  union all select 'credit_card_balance.SK_ID_CURR -> applications.SK_ID_CURR', 4, SK_ID_CURR from credit_card_balance
  union all select 'installments_payments.SK_ID_CURR -> applications.SK_ID_CURR', 5, SK_ID_CURR from installments_payments
  union all select 'bureau_balance.SK_ID_BUREAU -> bureau.SK_ID_BUREAU', 6, SK_ID_BUREAU from bureau_balance
  union all select 'pos_cash_balance.SK_ID_PREV -> previous_application.SK_ID_PREV', 7, SK_ID_PREV from pos_cash_balance
  union all select 'credit_card_balance.SK_ID_PREV -> previous_application.SK_ID_PREV', 8, SK_ID_PREV from credit_card_balance
  union all select 'installments_payments.SK_ID_PREV -> previous_application.SK_ID_PREV', 9, SK_ID_PREV from installments_payments
),
parents as (
  select 1 as o, k from apps union all select 2, k from apps union all select 3, k from apps
  union all select 4, k from apps union all select 5, k from apps
  union all select distinct 6, SK_ID_BUREAU from bureau
  union all select distinct 7, SK_ID_PREV from previous_application
  union all select distinct 8, SK_ID_PREV from previous_application
  union all select distinct 9, SK_ID_PREV from previous_application
)
select r.relation, count(*) as child_rows,
       count(*) filter (where p.k is null) as orphan_rows,
       count(distinct case when p.k is null then r.k end) as orphan_keys,
       (select count(*) from parents q where q.o = r.o and q.k not in (select k from rel x where x.o = r.o and x.k is not null)) as parents_without_children
from rel r left join parents p on p.o = r.o and p.k = r.k
group by r.relation, r.o
