-- Loans issued and repaid after 16 November 2023, 00:00 (DuckDB)
select
    count(*) filter (created_at > timestamp '2023-11-16') as loan_issued,
    sum(loan_amount) filter (created_at > timestamp '2023-11-16') as total_issued_amount,
    count(*) filter (paid_at > timestamp '2023-11-16') as loan_paid,
    sum(amount_paid) filter (paid_at > timestamp '2023-11-16') as total_paid_amount
from loans
