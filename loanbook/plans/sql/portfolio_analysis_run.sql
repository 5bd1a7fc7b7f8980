-- The headline findings about the portfolio (DuckDB)
with known as (
    select l.*, batch, interest_rate, if(l.status = 'default', 100, 0) as percent_defaulted
    from loans l
    join borrowers b using (user_id)
), dated as (
    select *, strftime(created_at, '%Y-%m') as issue_month from loans
), candidates (finding, subject, figure) as (
    select 'best_month_amount', issue_month, sum(loan_amount::decimal(28, 6))::double
    from dated group by all
    union all
    select 'best_month_count', issue_month, count(*) from dated group by all
    union all
    select 'best_batch', batch::varchar, sum(percent_defaulted) / count(*) from known group by all
    union all
    select 'safest_rate', interest_rate::varchar, sum(percent_defaulted) / count(*)
    from known group by all
    union all
    select 'worst_client', user_id::varchar, sum((due_amount - amount_paid)::decimal(28, 6))::double
    from known where status = 'default' group by all
)
select *
from candidates
where subject is not null and figure is not null
qualify row_number() over (
    partition by finding
    order by
        if(finding in ('best_batch', 'safest_rate'), figure, -figure),
        try_cast(subject as bigint),
        subject
) = 1
union all
select 'default_rate', 'all', avg(if(status = 'default', 100, 0)) from loans
union all
select 'earning_rate', 'all', 100 * sum(amount_paid - loan_amount - tax)
    / nullif(sum(loan_amount::decimal(28, 6)), 0)
from loans
