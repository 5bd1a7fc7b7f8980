-- Count, principal and share of each loan status per issue year (DuckDB)
select
    year(l.created_at)::int as years,
    count(*) as loan_issued,
    count(*) filter (l.status = 'default') as default_cnt,
    count(*) filter (l.status = 'paid') as paid_cnt,
    count(*) filter (l.status = 'ongoing') as ongoing_cnt,
    sum(loan_amount::decimal(28, 6))::double as issued_amount,
    sum(if(l.status = 'default', loan_amount, 0)) as default_amount,
    sum(if(l.status = 'paid', loan_amount, 0)) as paid_amount,
    sum(if(l.status = 'ongoing', loan_amount, 0)) as ongoing_amount,
    round((100 * default_cnt / loan_issued)::decimal(38, 10), 2)::double as default_rate,
    round((100 * paid_cnt / loan_issued)::decimal(38, 10), 2)::double as paid_rate,
    round((100 * ongoing_cnt / loan_issued)::decimal(38, 10), 2)::double as ongoing_rate
from loans l
join borrowers b using (user_id)
group by years
