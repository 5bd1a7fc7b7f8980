-- Loans whose 90 days had run out unsettled by 25 January 2024 (DuckDB)
with seen as (
    select * from loan_events where ts <= timestamp '2024-01-25'
), issues as (
    select loan_id, user_id, ts + interval 90 day as due_at
    from seen
    where kind = 'issued'
    qualify row_number() over (partition by loan_id order by ts, event_id) = 1
), settlements as (
    select loan_id, min(ts) as settled_at from seen where kind = 'paid' group by loan_id
)
select *
from issues
left join settlements using (loan_id)
where due_at <= timestamp '2024-01-25' and (settled_at is null or settled_at > due_at)
