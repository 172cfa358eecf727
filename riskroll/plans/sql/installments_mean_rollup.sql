select SK_ID_CURR,
       avg(coalesce(case when isnan("NUM_INSTALMENT_VERSION") then null else "NUM_INSTALMENT_VERSION" end, -99)) as NUM_INSTALMENT_VERSION,
       avg(coalesce(cast("NUM_INSTALMENT_NUMBER" as double), -99)) as NUM_INSTALMENT_NUMBER,
       avg(coalesce(case when isnan("DAYS_INSTALMENT") then null else "DAYS_INSTALMENT" end, -99)) as DAYS_INSTALMENT,
       avg(coalesce(case when isnan("DAYS_ENTRY_PAYMENT") then null else "DAYS_ENTRY_PAYMENT" end, -99)) as DAYS_ENTRY_PAYMENT,
       avg(coalesce(case when isnan("AMT_INSTALMENT") then null else "AMT_INSTALMENT" end, -99)) as AMT_INSTALMENT,
       avg(coalesce(case when isnan("AMT_PAYMENT") then null else "AMT_PAYMENT" end, -99)) as AMT_PAYMENT
from installments_payments group by SK_ID_CURR
