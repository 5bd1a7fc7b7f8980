-- Stored and staged loans without a client (DuckDB)
select *
from (
    select 'loans' as table_name, loan_id as row_key, loan_id, user_id, loan_amount from loans
    union all
    select 'staged_loans', stage_id, loan_id, user_id, loan_amount from staged_loans
)
where user_id is not null and user_id not in (select user_id from borrowers)
