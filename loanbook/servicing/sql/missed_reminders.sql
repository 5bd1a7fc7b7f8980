-- Ongoing loans that reminders do not reach (DuckDB)
with attempts as (
    select *, count(*) filter (status = 'Success') over (
        partition by loan_id order by sent_at desc, mail_id desc
    ) as successes_since
    from (select distinct * from mail_log)
), records as (
    select
        loan_id,
        l.user_id,
        due_at,
        count(*) filter (successes_since = 0) as failures_in_row,
        max(sent_at) as last_attempt_at
    from loans l
    left join attempts using (loan_id)
    where l.status = 'ongoing'
    group by all
)
select
    loan_id,
    user_id,
    case
        when due_at is null or due_at <= timestamp '2024-01-25' then 'outside_schedule'
        when u.user_id is null then 'no_contact'
        when last_attempt_at is null then 'never_attempted'
        when failures_in_row > 0 then 'last_failed'
    end as reason,
    failures_in_row,
    last_attempt_at
from records
left join user_details u using (user_id)
where reason is not null
