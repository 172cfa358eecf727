with m as (
  select SK_ID_PREV, MONTHS_BALANCE, min(SK_ID_CURR) as SK_ID_CURR, avg(AMT_BALANCE) as balance_month
  from (select distinct * from credit_card_balance) group by SK_ID_PREV, MONTHS_BALANCE
)
select SK_ID_PREV, MONTHS_BALANCE, SK_ID_CURR, balance_month,
       avg(balance_month) over w as rolling_3m_mean, cast(count(*) over w as integer) as months_in_window
from m window w as (partition by SK_ID_PREV order by MONTHS_BALANCE range between 2 preceding and current row)
