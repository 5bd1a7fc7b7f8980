-- The reminders of 25 January 2024 in the standard wording (DuckDB)
select
    loan_id,
    user_id,
    user_email as recipient,
    'Loan Payment Reminder' as subject,
    'Hello ' || coalesce(user_name, 'n/a')
        || ', your payment of ' || coalesce(round(due_amount::decimal(28, 6), 2)::varchar, 'n/a')
        || ' falls due on ' || due_at::date || '.' as body
from loans
join user_details using (user_id)
where status = 'ongoing' and due_at > timestamp '2024-01-25'
