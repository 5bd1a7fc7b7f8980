-- Defaults since 2023 per fifth of the clients, ranked by their score before 2023 (DuckDB)
with history as (
    select *, paid_at < timestamp '2023-01-01' as repaid
    from loans
    where created_at < timestamp '2023-01-01'
), features as (
    select
        user_id,
        (sum(amount_paid::decimal(28, 6)) filter (repaid))::double as amount,
        amount / nullif(sum(loan_amount::decimal(28, 6)), 0) as ratio,
        trunc(avg(trunc(epoch(paid_at - created_at) / 86400)) filter (repaid)) as taken
    from history
    group by user_id
), bounds as (
    select
        *,
        min(amount) over () as amount_low,
        max(amount) over () - amount_low as amount_range,
        min(ratio) over () as ratio_low,
        max(ratio) over () - ratio_low as ratio_range,
        max(taken) over () as taken_high,
        taken_high - min(taken) over () as taken_range
    from features
    where ratio is not null
), scored as (
    select *, round((
        0.5 * (amount - amount_low) / if(amount_range = 0, 1, amount_range)
        + 0.3 * (taken_high - taken) / if(taken_range = 0, 1, taken_range)
        + 0.2 * (ratio - ratio_low) / if(ratio_range = 0, 1, ratio_range)
    )::decimal(38, 10), 2)::double as score
    from bounds
), banded as (
    select
        user_id,
        1 + 5 * (row_number() over (order by score desc, user_id) - 1) // count(*) over () as band
    from scored
)
select
    band::int as band,
    count(distinct b.user_id) as client_count,
    count(loan_id) as later_loans,
    count(*) filter (status = 'default') as default_cnt,
    100 * default_cnt / nullif(later_loans, 0) as default_rate
from banded b
left join loans l on l.user_id = b.user_id and l.created_at >= timestamp '2023-01-01'
group by band
