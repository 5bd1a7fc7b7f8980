-- Records affected by each step of the close at the end of 25 January 2024 (DuckDB)
with staged as (
    select * from staged_loans where staged_at <= timestamp '2024-01-26'
), sound as (
    select *
    from staged
    where loan_id is not null
        and user_id in (select user_id from borrowers)
        and coalesce(length(status), 0) <= 20
), winners as (
    select * exclude (stage_id, staged_at)
    from sound
    qualify row_number() over (partition by loan_id order by staged_at desc, stage_id desc) = 1
), closed as (
    select user_id, status as old_status, case
        when status is distinct from 'ongoing' then status
        when paid_at <= timestamp '2024-01-26' then 'paid'
        when due_at <= timestamp '2024-01-26' then 'default'
        else status
    end as new_status
    from (
        select * from loans where loan_id not in (select loan_id from winners)
        union all
        select * from winners
    )
)
select 'staged_rows_rejected' as step, count(*) - (select count(*) from sound) as records
from staged
union all
select 'loans_merged', count(*) from winners
union all
select 'loans_paid', count(*) from closed where old_status = 'ongoing' and new_status = 'paid'
union all
select 'loans_defaulted', count(*) from closed
where old_status = 'ongoing' and new_status = 'default'
union all
select 'clients_denied', count(*) from borrowers
where (status is distinct from 'denied')
    and user_id in (select user_id from closed where new_status = 'default')
