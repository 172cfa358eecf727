select SK_ID_CURR, count(*) as n_total,
       count(*) filter (where NAME_CONTRACT_STATUS = 'Approved') as n_approved,
       count(*) filter (where NAME_CONTRACT_STATUS = 'Refused') as n_refused,
       count(*) filter (where NAME_CONTRACT_STATUS = 'Canceled') as n_canceled,
       count(*) filter (where NAME_CONTRACT_STATUS = 'Unused offer') as n_unused_offer,
       coalesce(sum(case when NAME_CONTRACT_STATUS = 'Approved'
                         then coalesce(case when isnan(AMT_CREDIT) then null else AMT_CREDIT end, 0) end), 0) as approved_credit,
       (count(*) filter (where NAME_CONTRACT_STATUS = 'Refused')) / count(*) as refused_share
from previous_application group by SK_ID_CURR
