-- Every version of each client's terms (DuckDB)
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
    where op = 'update'
        and user_id is not null
        and coalesce(length(status), 0) <= 20
        and coalesce(length(new_reason), 0) <= 200
        and (credit_limit is null or new_limit is not null)
        and (interest_rate is null or new_rate is not null)
), entries as (
    select user_id, created_at as valid_from, null as place, status, credit_limit, interest_rate
    from borrowers
    union all
    select user_id, requested_at, request_id, r.status, new_limit, new_rate
    from valid r
    join borrowers b using (user_id)
    where requested_at >= created_at
), versions as (
    select *
    from entries
    window account as (partition by user_id order by valid_from, place nulls first)
    qualify place is null
        or status is distinct from lag(status) over account
        or credit_limit is distinct from lag(credit_limit) over account
        or interest_rate is distinct from lag(interest_rate) over account
)
select
    user_id,
    row_number() over account as version_no,
    valid_from,
    lead(valid_from) over account as valid_to,
    status,
    credit_limit,
    interest_rate
from versions
window account as (partition by user_id order by valid_from, place nulls first)
