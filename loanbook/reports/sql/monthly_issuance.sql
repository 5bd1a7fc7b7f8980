-- Loans, principal and expected earning per issue month (DuckDB)
select
    year(created_at)::int as years,
    month(created_at)::int as months,
    count(*) as cnt,
    sum(loan_amount::decimal(28, 6))::double as total_loan_amount,
    sum((due_amount - loan_amount - tax)::decimal(28, 6))::double as expected_earning,
    100 * expected_earning / nullif(total_loan_amount, 0) as per
from loans
group by years, months
