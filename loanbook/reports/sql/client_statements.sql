-- Each client's movements with a running total, as one plain window (DuckDB)
with movements as (
    select distinct *, coalesce(if(kind = 'issued', amount, -amount), 0) as movement
    from loan_events
    where kind in ('issued', 'payment') and ts is not null
)
select
    event_id,
    user_id,
    loan_id,
    ts,
    row_number() over account as line_no,
    movement,
    round(sum(movement::decimal(28, 6)) over account, 2)::double as net_lent
from movements
window account as (partition by user_id order by ts, event_id)
