-- Moves between arrears states, by joining every month to its loans (DuckDB)
with calendar as (
    select opens, opens + interval 1 month as closes
    from generate_series(timestamp '2020-01-01', timestamp '2023-12-01', interval 1 month) t(opens)
), moves as (
    select
        opens::date as month_start,
        case
            when paid_at <= opens then 'paid'
            when due_at > opens then 'current'
            when due_at + interval 30 day > opens then 'late_30'
            when due_at + interval 60 day > opens then 'late_60'
            when due_at + interval 90 day > opens then 'late_90'
            else 'lost'
        end as from_state,
        case
            when paid_at <= closes then 'paid'
            when due_at > closes then 'current'
            when due_at + interval 30 day > closes then 'late_30'
            when due_at + interval 60 day > closes then 'late_60'
            when due_at + interval 90 day > closes then 'late_90'
            else 'lost'
        end as to_state
    from calendar
    join loans on created_at < opens and due_at is not null
)
select
    *,
    count(*) as loan_count,
    100 * count(*) / sum(count(*)) over (partition by month_start, from_state) as roll_rate
from moves
where from_state <> 'paid'
group by month_start, from_state, to_state
