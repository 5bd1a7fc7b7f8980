-- Monthly issuance in hundreds of thousands, with labels (DuckDB)
select
    year(created_at)::int as years,
    month(created_at)::int as months,
    count(*) as cnt,
    sum(loan_amount::decimal(28, 6))::double / 100000 as total_loan_amount,
    sum((due_amount - loan_amount - tax)::decimal(28, 6))::double / 100000 as expected_earning,
    100 * expected_earning / nullif(total_loan_amount, 0) as per,
    strftime(min(created_at), '%m-%Y') as month_label
from loans
where created_at is not null
group by years, months
order by years, months
