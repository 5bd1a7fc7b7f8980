-- Messages per job for every second day from 25 January to 8 February 2024 (DuckDB)
with runs as (
    select generate_series as as_of
    from generate_series(timestamp '2024-01-25', timestamp '2024-02-08', interval 2 day)
)
select
    as_of::date as run_date,
    'reminder' as job,
    count(loan_id) as messages,
    count(distinct user_id) as clients_reminded
from runs
left join (loans join user_details using (user_id)) on status = 'ongoing' and due_at > as_of
group by all
union all
select as_of::date, 'summary', 1, 0 from runs
