-- Default rate per client batch (DuckDB)
select
    batch,
    count(*) as loan_issued,
    count(*) filter (l.status = 'default') as default_cnt,
    100 * default_cnt / loan_issued as default_rate
from loans l
join borrowers b using (user_id)
group by batch
