-- Runs of loans, each taken within 24 hours of repaying the one before (DuckDB)
with linked as (
    select *, epoch(created_at - lag(paid_at) over account) between 0 and 86400 as continues
    from loans
    where created_at is not null
    window account as (partition by user_id order by created_at, loan_id)
), chained as (
    select *, count(*) filter (continues is not true) over account as chain
    from linked
    window account as (partition by user_id order by created_at, loan_id)
)
select
    first(loan_id order by created_at, loan_id) as first_loan_id,
    user_id,
    last(loan_id order by created_at, loan_id) as last_loan_id,
    count(*) as loan_count,
    min(created_at) as started_at,
    coalesce(sum(loan_amount), 0) as total_loan_amount,
    last(status order by created_at, loan_id) as last_status
from chained
group by user_id, chain
having count(*) > 1
