-- Attempts and failures per reminder run, against the five runs before it; skipped runs (DuckDB)
with runs as (
    select
        sent_at::date as run_date,
        count(distinct mail_id) as attempts,
        count(distinct mail_id) filter (status is distinct from 'Success') as failures,
        100 * failures / attempts as failure_rate
    from mail_log
    group by run_date
), gaps as (
    select
        run_date,
        coalesce(lead(run_date) over (order by run_date) - 2, date '2024-01-24') as last
    from runs
)
select
    *,
    attempts < -0.75 * coalesce(quantile_disc(-attempts, 0.5) over recent, 0) as cut_short,
    failure_rate > 10 + coalesce(quantile_disc(failure_rate, 0.5) over recent, 0) as outage,
    false as skipped
from runs
window recent as (order by run_date rows between 5 preceding and 1 preceding)
union all
select
    unnest(generate_series(run_date + 2, last, interval 2 day))::date,
    0, 0, null, false, false, true
from gaps
