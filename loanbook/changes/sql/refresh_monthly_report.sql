-- Monthly totals of the merged book, recomputed in full (DuckDB)
with winners as (
    select * exclude (stage_id, staged_at)
    from staged_loans
    where loan_id is not null
        and user_id in (select user_id from borrowers)
        and coalesce(length(status), 0) <= 20
    qualify row_number() over (partition by loan_id order by staged_at desc, stage_id desc) = 1
), merged as (
    select * from loans where loan_id not in (select loan_id from winners)
    union all
    select * from winners
), periods as (
    select
        date_trunc('month', created_at) as period,
        bool_or(loan_id in (select loan_id from winners)) as restated
    from (select * from loans union all select * from winners)
    where created_at is not null
    group by period
)
select
    year(period)::int as years,
    month(period)::int as months,
    count(loan_id) as loan_issued,
    count(*) filter (status = 'default') as default_cnt,
    coalesce(sum(loan_amount), 0) as total_loan_amount,
    coalesce(sum(amount_paid), 0) as total_amount_paid,
    restated
from periods
left join merged on date_trunc('month', created_at) = period
group by period, restated
