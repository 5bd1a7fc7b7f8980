-- Internal rate of return per issue month, by bisection over the single loans (DuckDB)
with recursive finished as (
    select
        date_trunc('month', created_at)::date as month_start,
        loan_amount + tax as outlay,
        amount_paid,
        epoch(coalesce(paid_at, due_at) - created_at) / 86400 / 365 as duration
    from loans
    where created_at < timestamp '2023-11-01'
        and status in ('paid', 'default')
        and outlay > 0
        and amount_paid >= 0
        and duration > 0
), bracket (month_start, step, low, high) as (
    select distinct month_start, 0, 0.01::double, 100::double from finished
    union all
    select month_start, step + 1, if(covers, middle, low), if(covers, high, middle)
    from (
        select *, (low + high) / 2 as middle, (
            select sum(amount_paid / ((low + high) / 2) ^ duration) >= sum(outlay)
            from finished f
            where f.month_start = bracket.month_start
        ) as covers
        from bracket
        where step < 60
    )
)
select
    month_start,
    count(*) as loan_count,
    sum(outlay) as total_outlay,
    case
        when total_outlay
            between sum(amount_paid / 100 ^ duration) and sum(amount_paid / 0.01 ^ duration)
        then min(low)
    end as annual_factor
from finished
join bracket using (month_start)
where step = 60
group by month_start
