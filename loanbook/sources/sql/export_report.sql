-- Defaulted loans with contacts (DuckDB)
select loan_id, user_id, user_name, user_address, due_at, due_amount, amount_paid
from loans
left join user_details using (user_id)
where status = 'default'
