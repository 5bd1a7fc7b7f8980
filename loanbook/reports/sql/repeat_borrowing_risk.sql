-- Risk, size and pace by a loan's place in its client's history (DuckDB)
with numbered as (
    select
        *,
        least(row_number() over account, 10)::int as loan_number,
        epoch(created_at - lag(created_at) over account) / 86400 as gap_days
    from loans
    where created_at is not null
    window account as (partition by user_id order by created_at, loan_id)
)
select
    loan_number,
    count(*) as loan_issued,
    count(*) filter (status = 'default') as default_cnt,
    100 * default_cnt / loan_issued as default_rate,
    avg(loan_amount) as avg_loan_amount,
    avg(gap_days) as avg_gap_days
from numbered
group by loan_number
