-- Defaulted loans of 1,000 or more since 2023, with batch and email (DuckDB)
select loan_id, user_id, l.created_at, loan_amount, batch, user_email
from loans l
join borrowers b using (user_id)
left join user_details u using (user_id)
where l.status = 'default' and l.created_at >= timestamp '2023-01-01' and loan_amount >= 1000
