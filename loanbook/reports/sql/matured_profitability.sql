-- Realised earning of the months before November 2023 (DuckDB)
with totals as (
    select
        year(created_at)::int as years,
        month(created_at)::int as months,
        count(*) as loan_issued,
        sum(loan_amount::decimal(28, 6)) as lent,
        sum(if(status = 'default', due_amount, 0)::decimal(28, 6)) as defaulted,
        sum(amount_paid::decimal(28, 6)) as repaid,
        sum((amount_paid - loan_amount - tax)::decimal(28, 6)) as earned
    from loans
    where created_at < timestamp '2023-11-01'
    group by all
)
select
    years,
    months,
    loan_issued,
    round(lent, 2)::double as total_loan_amount,
    round(defaulted, 2)::double as default_amount,
    round(repaid, 2)::double as total_amount_paid,
    round(earned, 2)::double as total_earning,
    round((100 * earned / nullif(lent, 0))::decimal(38, 10), 2)::double as earning_rate,
    printf('%02d-%04d', months, years) as month_label,
    coalesce(earning_rate > 0, false) as is_profitable
from totals
