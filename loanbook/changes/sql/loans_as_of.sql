-- The loan table at the start of January 2024, straight from the dates and payments (DuckDB)
with paid as (
    select loan_id, sum(amount::decimal(28, 6)) as total
    from (select distinct * from loan_events)
    where kind = 'payment' and ts <= timestamp '2024-01-01'
    group by loan_id
)
select
    loan_id,
    user_id,
    created_at,
    due_at,
    if(paid_at <= timestamp '2024-01-01', paid_at, null) as paid_at,
    case
        when paid_at <= timestamp '2024-01-01' then 'paid'
        when due_at <= timestamp '2024-01-01' then 'default'
        else 'ongoing'
    end as status,
    loan_amount,
    tax,
    due_amount,
    round(coalesce(total, 0), 2)::double as amount_paid
from loans left join paid using (loan_id)
where created_at <= timestamp '2024-01-01'
