-- Growth of principal between the years before 2024 (DuckDB)
with totals as (
    select year(created_at)::int as years, sum(loan_amount::decimal(28, 6)) as lent
    from loans
    where created_at < timestamp '2024-01-01'
    group by all
)
select
    years,
    case
        when years = (select min(years) from totals) then 0
        else round((100 * (lent - previous) / nullif(previous, 0))::decimal(38, 10), 2)::double
    end as growth_percentage
from (select *, lag(lent) over (order by years) as previous from totals)
