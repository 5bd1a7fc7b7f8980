-- The outcome of every client request, taken in order (DuckDB)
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
)
select distinct request_id, r.user_id, case
    when coalesce(r.op, '') not in ('insert', 'update') then 'unknown_op'
    when client_exists is null then 'invalid'
    when r.op = 'insert' then if(client_exists, 'duplicate_key', 'inserted')
    else if(client_exists, 'updated', 'unknown_client')
end as outcome
from borrower_requests r
left join in_order using (request_id)
