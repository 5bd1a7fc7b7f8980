-- Ongoing loans that were repaid or fell due by 25 January 2024 (DuckDB)
select
    loan_id,
    user_id,
    if(paid_at <= timestamp '2024-01-25', 'paid', 'default') as new_status,
    round(due_amount::decimal(28, 6) - amount_paid::decimal(28, 6), 2)::double as unpaid_amount
from loans
where status = 'ongoing' and least(paid_at, due_at) <= timestamp '2024-01-25'
