-- The months with the most principal and the most loans (DuckDB)
with issued as (
    select
        year(created_at)::int as years,
        month(created_at)::int as months,
        count(*) as cnt,
        sum(loan_amount::decimal(28, 6))::double as total_loan_amount
    from loans
    where created_at is not null
    group by all
)
select 'amount' as criterion, * from issued
where total_loan_amount = (select max(total_loan_amount) from issued)
union all
select 'count', * from issued where cnt = (select max(cnt) from issued)
