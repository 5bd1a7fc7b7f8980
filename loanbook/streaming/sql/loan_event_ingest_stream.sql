-- The valid events, each once, with late ones marked (DuckDB)
select distinct
    event_id, loan_id, user_id, kind, ts, amount, recorded_at > ts + interval 24 hour as is_late
from loan_events
where kind in ('issued', 'payment', 'paid') and ts is not null and amount is not null
