-- Collections of each issue month by loan age (DuckDB)
with aged as (
    select
        *,
        date_trunc('month', created_at)::date as month_start,
        unnest([30, 60, 90, 120, 150, 180]) as age_days
    from loans
), per_loan as (
    select month_start, age_days, l.loan_id, due_amount, sum(amount::decimal(28, 6)) as received
    from aged l
    left join (select distinct * from loan_events where kind = 'payment') e
        on e.loan_id = l.loan_id and ts <= created_at + to_days(age_days)
    where month_start + interval 1 month + to_days(age_days) <= timestamp '2024-01-25'
    group by all
)
select
    month_start,
    age_days,
    count(*) as loan_issued,
    round(coalesce(sum(due_amount::decimal(28, 6)), 0), 2)::double as total_due,
    round(coalesce(sum(received), 0), 2)::double as collected,
    100 * collected / nullif(total_due, 0) as collected_rate
from per_loan
group by month_start, age_days
