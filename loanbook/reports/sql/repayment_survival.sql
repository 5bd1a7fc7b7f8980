-- Kaplan-Meier share of unpaid loans per batch and age (DuckDB)
with observed as (
    select
        batch,
        coalesce(paid_at <= timestamp '2024-01-25', false) as is_repaid,
        floor(epoch(if(is_repaid, paid_at, timestamp '2024-01-25') - l.created_at) / 86400)::bigint
            as age_days
    from loans l
    join borrowers b using (user_id)
    where l.created_at <= timestamp '2024-01-25' and (paid_at < l.created_at) is not true
), steps as (
    select
        batch,
        age_days,
        (
            select count(*) from observed o
            where o.batch is not distinct from s.batch and o.age_days >= s.age_days
        ) as at_risk,
        count(*) as repaid
    from observed s
    where is_repaid
    group by batch, age_days
)
select *, product(1 - repaid / at_risk) over (partition by batch order by age_days) as unpaid_share
from steps
