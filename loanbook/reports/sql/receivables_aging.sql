-- Unpaid balances per batch and 30-day band from the due date (DuckDB)
select
    batch,
    case when due_at is not null then
        least(greatest(floor(epoch(timestamp '2024-01-25' - due_at) / 86400 / 30), -3), 12)::int
    end as age_band,
    count(*) as loan_count,
    count(distinct user_id) as client_count,
    round(sum((coalesce(due_amount, 0) - coalesce(amount_paid, 0))::decimal(28, 6)), 2)::double
        as unpaid_amount
from loans l
join borrowers b using (user_id)
where l.status in ('ongoing', 'default')
group by all
