-- Payments within 48 hours of each delivered reminder, as a plain range join (DuckDB)
select
    mail_id,
    m.loan_id,
    sent_at,
    count(event_id) as payment_count,
    coalesce(sum(amount), 0) as amount_received,
    min(ts) as first_payment_at
from (select distinct * from mail_log where status = 'Success') m
left join (select distinct * from loan_events where kind = 'payment' and amount > 0) e
    on e.loan_id = m.loan_id and ts > sent_at and ts <= sent_at + interval 48 hour
group by all
