-- The reminder interval of each upcoming payment, and whether it has run out (DuckDB)
with upcoming as (
    select
        loan_id,
        user_id,
        floor(epoch(due_at - timestamp '2024-01-25') / 86400)::bigint as due_in,
        case when due_in >= 60 then 14 when due_in >= 14 then 7 when due_in >= 7 then 3 else 1 end
            as frequency_days,
        (
            select max(sent_at) from mail_log m
            where m.loan_id = loans.loan_id
                and m.status = 'Success'
                and sent_at < timestamp '2024-01-25'
        ) as last_sent_at
    from loans
    join user_details using (user_id)
    where status = 'ongoing' and due_at > timestamp '2024-01-25'
)
select *, coalesce(date '2024-01-25' - last_sent_at::date >= frequency_days, true) as send_today
from upcoming
