-- The ten highest repayment scores (DuckDB)
with features as (
    select
        user_id,
        sum(if(l.status = 'paid', amount_paid, 0)::decimal(28, 6))::double as amount,
        amount / nullif(sum(loan_amount::decimal(28, 6)), 0) as ratio,
        trunc(avg(trunc(epoch(paid_at - l.created_at) / 86400))) as taken
    from loans l
    join borrowers b using (user_id)
    where b.status = 'approved'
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
    where taken is not null
), scored as (
    select *, round((
        0.5 * (amount - amount_low) / if(amount_range = 0, 1, amount_range)
        + 0.3 * (taken_high - taken) / if(taken_range = 0, 1, taken_range)
        + 0.2 * (ratio - ratio_low) / if(ratio_range = 0, 1, ratio_range)
    )::decimal(38, 10), 2)::double as score
    from bounds
)
select
    user_id,
    round(amount::decimal(28, 6), 2)::double as total_paid_amount,
    round(ratio::decimal(38, 10), 2)::double as repayment_ratio,
    taken::bigint as avg_return_time,
    score
from scored
order by score desc nulls last, user_id
limit 10
