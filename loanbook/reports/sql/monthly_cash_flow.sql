-- Cash lent and received per month, with the running position (DuckDB)
with movements as (
    select distinct
        event_id, kind, amount::decimal(28, 6) as cash, date_trunc('month', ts) as period
    from loan_events
    where kind in ('issued', 'payment') and ts is not null
), calendar as (
    select unnest(generate_series(min(period), max(period), interval 1 month)) as period
    from movements
), flows as (
    select
        period,
        coalesce(sum(cash) filter (kind = 'issued'), 0) as cash_out,
        coalesce(sum(cash) filter (kind = 'payment'), 0) as cash_in,
        sum(cash_in - cash_out) over (order by period) as balance
    from calendar
    left join movements using (period)
    group by period
)
select
    period::date as month_start,
    round(cash_out, 2)::double as lent,
    round(cash_in, 2)::double as received,
    round(cash_in - cash_out, 2)::double as net_flow,
    round(balance, 2)::double as cash_position,
    round(greatest(-min(balance) over (order by period), 0), 2)::double as capital_needed
from flows
