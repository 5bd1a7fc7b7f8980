-- Count, principal and share of each loan status per client batch (DuckDB)
select
    batch,
    count(*) as loan_issued,
    count(*) filter (l.status = 'default') as default_cnt,
    count(*) filter (l.status = 'paid') as paid_cnt,
    count(*) filter (l.status = 'ongoing') as ongoing_cnt,
    sum(loan_amount::decimal(28, 6))::double as issued_amount,
    sum(if(l.status = 'default', loan_amount, 0)) as default_amount,
    sum(if(l.status = 'paid', loan_amount, 0)) as paid_amount,
    sum(if(l.status = 'ongoing', loan_amount, 0)) as ongoing_amount,
    100 * default_amount / nullif(issued_amount, 0) as default_rate_amount,
    100 * paid_amount / nullif(issued_amount, 0) as paid_rate_amount,
    100 * ongoing_amount / nullif(issued_amount, 0) as ongoing_rate_amount,
    100 * default_cnt / loan_issued as default_rate,
    100 * paid_cnt / loan_issued as paid_rate,
    100 * ongoing_cnt / loan_issued as ongoing_rate
from loans l
join borrowers b using (user_id)
group by batch
