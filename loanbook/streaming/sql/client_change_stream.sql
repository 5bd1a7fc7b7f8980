-- The client table after all requests, taken in order (DuckDB)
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
    where op in ('insert', 'update')
        and user_id is not null
        and coalesce(length(status), 0) <= 20
        and coalesce(length(new_reason), 0) <= 200
        and (credit_limit is null or new_limit is not null)
        and (interest_rate is null or new_rate is not null)
), in_order as (
    select *, user_id in (select user_id from borrowers) or count(*) filter (op = 'insert') over (
        partition by user_id order by requested_at, request_id
        rows between unbounded preceding and 1 preceding
    ) > 0 as client_exists
    from valid
), applied as (
    select * from in_order where client_exists = (op = 'update')
), origins as (
    select user_id, created_at, batch from borrowers
    union all
    select user_id, requested_at, batch from applied where op = 'insert'
)
select * from borrowers where user_id not in (select user_id from applied)
union all
select
    user_id,
    o.created_at,
    status,
    o.batch,
    new_limit,
    new_rate,
    new_reason,
    if(status = 'denied', requested_at, null)
from applied
join origins o using (user_id)
qualify row_number() over (partition by user_id order by requested_at desc, request_id desc) = 1
