-- Payouts to unknown or denied clients, or above the limit (DuckDB)
select *
from (
    select
        event_id,
        unnest([
            if(b.user_id is null, 'unknown_client', null),
            if(status = 'denied' and ts > denied_at, 'after_denial', null),
            if(amount > credit_limit, 'over_limit', null)
        ]) as rule,
        loan_id,
        e.user_id,
        ts
    from (select distinct * from loan_events where kind = 'issued') e
    left join borrowers b using (user_id)
)
where rule is not null
