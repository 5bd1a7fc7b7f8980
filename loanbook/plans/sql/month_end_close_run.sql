-- The monthly statement through December 2023, each month summed from the loans anew (DuckDB)
with usable as (
    select
        loan_id,
        created_at,
        due_at,
        due_amount::decimal(28, 6) as billed,
        billed - loan_amount::decimal(28, 6) - tax::decimal(28, 6) as interest
    from loans
    where loan_amount is not null and tax is not null and due_amount is not null
        and due_at > created_at
),
payments as (
    select distinct event_id, loan_id, ts, amount::decimal(28, 6) as paid, ts <= due_at as in_time
    from loan_events join usable using (loan_id)
    where kind = 'payment' and ts is not null and amount is not null
),
write_offs as (
    select due_at, billed - coalesce(sum(paid) filter (in_time), 0) as unpaid
    from usable left join payments using (loan_id)
    group by loan_id, due_at, billed
),
months as (
    select unnest(
        generate_series(date_trunc('month', min(moment)), timestamp '2023-12-01', interval 1 month)
    ) as opens
    from (select created_at as moment from usable union all select ts from payments)
),
totals as (
    select
        opens,
        (select coalesce(sum(billed), 0) from usable
            where date_trunc('month', created_at) = opens) as billed,
        (select coalesce(sum(paid), 0) from payments
            where in_time and date_trunc('month', ts) = opens) as collected,
        (select coalesce(sum(unpaid), 0) from write_offs
            where date_trunc('month', due_at) = opens) as written_off,
        (select coalesce(sum(paid), 0) from payments
            where not in_time and date_trunc('month', ts) = opens) as recovered,
        (
            select coalesce(fsum(
                interest::double
                * (epoch_us(least(due_at, closes)) - epoch_us(greatest(created_at, opens)))
                / (epoch_us(due_at) - epoch_us(created_at))
            ), 0)::decimal(28, 6)
            from usable
            where created_at < closes and due_at > opens
        ) as earned
    from (select opens, opens + interval 1 month as closes from months)
)
select
    opens::date as month_start,
    round(billed, 2)::double as billed,
    round(collected, 2)::double as collected,
    round(written_off, 2)::double as written_off,
    round(recovered, 2)::double as recovered,
    round(earned, 2)::double as interest_earned,
    round(earned - written_off + recovered, 2)::double as net_income,
    round(sum(billed - collected - written_off) over (order by opens), 2)::double as receivable
from totals
