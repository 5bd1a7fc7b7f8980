-- The open loans of each day, by joining every day to its loans (DuckDB)
with calendar as (
    select generate_series::date as book_date
    from generate_series(timestamp '2020-01-01', timestamp '2024-01-24', interval 1 day)
)
select
    book_date,
    count(loan_id) as open_loans,
    round(coalesce(sum(loan_amount::decimal(18, 6)), 0), 2)::double as open_principal,
    count(*) filter (due_at::date <= book_date) as overdue_loans,
    count(distinct user_id) as open_clients
from calendar
left join loans
    on created_at::date <= book_date and coalesce(paid_at::date, date 'infinity') > book_date
group by book_date
