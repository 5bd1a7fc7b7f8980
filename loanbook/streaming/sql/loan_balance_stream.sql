-- Each loan's payout, payments and settlement (DuckDB)
select
    loan_id,
    min(ts) filter (kind = 'issued') as issued_at,
    first(amount order by ts, event_id) filter (kind = 'issued') as loan_amount,
    count(*) filter (kind = 'payment') as payment_count,
    round(coalesce(sum(amount::decimal(28, 6)) filter (kind = 'payment'), 0), 2)::double
        as amount_paid,
    max(ts) filter (kind = 'payment') as last_payment_at,
    min(ts) filter (kind = 'paid') as paid_at
from (select distinct * from loan_events)
where kind in ('issued', 'payment', 'paid') and ts is not null
group by loan_id
