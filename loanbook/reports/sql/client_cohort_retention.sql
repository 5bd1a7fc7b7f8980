-- Borrowing by first-loan month and months since (DuckDB)
with placed as (
    select *, date_trunc('month', min(created_at) over (partition by user_id))::date as cohort_month
    from loans
    where created_at is not null
), cohorts as (
    select cohort_month, count(distinct user_id) as clients from placed group by all
)
select
    cohort_month,
    date_diff('month', cohort_month, created_at::date)::int as months_since,
    count(distinct user_id) as active_clients,
    count(*) as loan_issued,
    coalesce(sum(loan_amount), 0) as total_loan_amount,
    100 * active_clients / min(clients) as retention_rate
from placed
join cohorts using (cohort_month)
group by cohort_month, months_since
