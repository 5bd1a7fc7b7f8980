-- The client table after the valid inserts (DuckDB)
with valid as (
    select distinct
        request_id,
        requested_at,
        op,
        user_id,
        status,
        batch,
        try_cast(round(credit_limit) as bigint) as new_limit,
        try_cast(round(interest_rate) as int) as new_rate,
        if(status = 'denied', denied_reason, null) as new_reason
    from borrower_requests
    where op = 'insert'
        and user_id is not null
        and coalesce(length(status), 0) <= 20
        and coalesce(length(new_reason), 0) <= 200
        and (credit_limit is null or new_limit is not null)
        and (interest_rate is null or new_rate is not null)
)
select * from borrowers
union all
select
    user_id,
    timestamp '2024-01-25',
    status,
    batch,
    new_limit,
    new_rate,
    new_reason,
    if(status = 'denied', timestamp '2024-01-25', null)
from valid
where user_id not in (select user_id from borrowers)
qualify row_number() over (partition by user_id order by requested_at, request_id) = 1
