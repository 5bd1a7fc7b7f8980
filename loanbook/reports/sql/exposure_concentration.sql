-- Clients ranked by what they owe, with the cumulative share (DuckDB)
with debts as (
    select
        user_id,
        round(sum((coalesce(due_amount, 0) - coalesce(amount_paid, 0))::decimal(28, 6)), 2) as owed
    from loans
    where status in ('ongoing', 'default')
    group by user_id
    having owed > 0
)
select
    user_id,
    owed::double as exposure,
    row_number() over ranking as exposure_rank,
    100 * sum(owed) over ranking / sum(owed) over () as cumulative_share
from debts
window ranking as (order by owed desc, user_id)
