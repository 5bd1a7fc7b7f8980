-- Amount repaid, repayment ratio and days to repay per approved client (DuckDB)
select
    user_id,
    count(*) as cnt,
    sum(loan_amount::decimal(28, 6))::double as total_loan_amount,
    sum(if(l.status = 'paid', amount_paid, 0)::decimal(28, 6))::double as total_paid_amount,
    total_paid_amount / nullif(total_loan_amount, 0) as repayment_ratio,
    trunc(avg(trunc(epoch(paid_at - l.created_at) / 86400)))::bigint as avg_return_time
from loans l
join borrowers b using (user_id)
where b.status = 'approved'
group by user_id
