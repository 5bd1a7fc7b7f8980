-- Ongoing loans that are not due yet, with contacts (DuckDB)
select
    loan_id,
    user_id,
    user_name,
    user_email,
    due_amount,
    due_at,
    floor(epoch(due_at - timestamp '2024-01-25') / 86400)::bigint as due_in
from loans
join user_details using (user_id)
where status = 'ongoing' and due_at > timestamp '2024-01-25'
