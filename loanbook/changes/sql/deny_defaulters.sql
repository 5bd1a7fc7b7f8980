-- The client table with all defaulters denied (DuckDB)
select * exclude (deny) replace (
    if(deny, 'denied', status) as status,
    if(deny, 'Defaulter', denied_reason) as denied_reason,
    if(deny, timestamp '2024-01-25', denied_at) as denied_at
)
from (
    select
        *,
        (status is distinct from 'denied')
            and user_id in (select user_id from loans where loans.status = 'default') as deny
    from borrowers
)
