-- Default rate per interest rate in force at issue, from all loan and update pairs (DuckDB)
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
), priced as (
    select l.status, if(r.request_id is null, b.interest_rate, r.new_rate) as rate_at_issue
    from loans l
    join borrowers b using (user_id)
    left join valid r on r.user_id = l.user_id and r.requested_at <= l.created_at
    qualify row_number() over (partition by loan_id order by requested_at desc, request_id desc) = 1
)
select
    rate_at_issue,
    count(*) as loan_issued,
    count(*) filter (status = 'default') as default_cnt,
    100 * default_cnt / loan_issued as default_rate
from priced
group by rate_at_issue
