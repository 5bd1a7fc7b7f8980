-- Expected repayments in the 13 weeks from 25 January 2024, worked out loan by loan (DuckDB)
with observed as (
    select
        l.*,
        batch,
        coalesce(paid_at <= timestamp '2024-01-25', false) as is_repaid,
        floor(epoch(if(is_repaid, paid_at, timestamp '2024-01-25') - l.created_at) / 86400) as age
    from loans l
    join borrowers b using (user_id)
    where l.created_at <= timestamp '2024-01-25' and (paid_at < l.created_at) is not true
), steps as (
    select
        batch,
        age,
        1 - count(*) filter (is_repaid) / sum(count(*)) over (partition by batch order by age desc)
            as stays_unpaid
    from observed
    group by batch, age
), chances as (
    select
        loan_id,
        ahead,
        coalesce(due_amount, 0) - coalesce(amount_paid, 0) as balance,
        coalesce(product(stays_unpaid) filter (s.age < o.age + ahead), 1)
            - coalesce(product(stays_unpaid) filter (s.age < o.age + ahead + 7), 1) as chance
    from (select *, unnest(range(0, 91, 7)) as ahead from observed) o
    left join steps s on (s.batch is not distinct from o.batch) and s.age >= o.age
    where status = 'ongoing' and not is_repaid
    group by all
)
select
    date '2024-01-25' + ahead::int as week_start,
    sum(chance) as expected_loans,
    sum(chance * balance) as expected_amount
from chances
group by all
