select cast(RECORDED_AT as date) as recorded_day, count(*) as n_rows,
       count(*) filter (where epoch_us(LOADED_AT) - epoch_us(RECORDED_AT) > 172800000000) as n_late,
       max(epoch_us(LOADED_AT) - epoch_us(RECORDED_AT)) / 3600000000.0 as max_delay_hours
from installments_payments group by 1
