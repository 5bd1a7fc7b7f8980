-- Second payouts, and payments within five minutes of an equal one, under new event ids (DuckDB)
select
    event_id,
    loan_id,
    kind,
    ts,
    amount as excess_amount,
    lag(event_id) over alike as repeats_event_id,
    (epoch_us(ts) - epoch_us(lag(ts) over alike)) / 1e6 as seconds_apart
from (select distinct * from loan_events)
where kind in ('issued', 'payment') and ts is not null and amount is not null
window alike as (partition by loan_id, kind, amount order by ts, event_id)
qualify repeats_event_id is not null and (kind = 'issued' or seconds_apart <= 300)
