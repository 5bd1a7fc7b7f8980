-- Accounts whose email is missing, malformed, or failed at each of three or more attempts (DuckDB)
select *
from (
    select user_id, user_email, phone_number, case
        when coalesce(trim(user_email, ' '), '') = '' then 'missing'
        when not regexp_full_match(trim(user_email, ' '), '[^@\s]+@[^@\s.]+(\.[^@\s.]+)+')
            then 'malformed'
        when (
            select count(distinct mail_id) >= 3 and count(*) filter (status = 'Success') = 0
            from mail_log m
            where m.user_id = u.user_id and recipient = user_email
        ) then 'always_fails'
    end as problem
    from user_details u
)
where problem is not null
