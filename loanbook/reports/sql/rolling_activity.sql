-- Activity in the 7 and 70 days up to each midnight, by joining every window to its loans (DuckDB)
with windows as (
    select midnight, unnest([7, 70]) as lookback_days
    from generate_series(timestamp '2020-01-01', timestamp '2024-01-25', interval 1 day) t(midnight)
), issued as (
    select
        midnight,
        lookback_days,
        count(loan_id) as loan_issued,
        round(coalesce(sum(loan_amount::decimal(18, 6)), 0), 2)::double as total_issued_amount,
        count(distinct user_id) as borrowing_clients
    from windows
    left join loans on created_at > midnight - to_days(lookback_days) and created_at <= midnight
    group by all
), repaid as (
    select
        midnight,
        lookback_days,
        count(loan_id) as loan_paid,
        round(coalesce(sum(amount_paid::decimal(18, 6)), 0), 2)::double as total_paid_amount
    from windows
    left join loans on paid_at > midnight - to_days(lookback_days) and paid_at <= midnight
    group by all
)
select midnight::date as report_date, * exclude (midnight)
from issued
join repaid using (midnight, lookback_days)
