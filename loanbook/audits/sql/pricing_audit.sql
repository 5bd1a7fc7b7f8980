-- Loans repriced with simple interest; the flags are decided in exact decimals (DuckDB)
select
    loan_id,
    l.created_at + interval 90 day as expected_due_at,
    loan_amount * 0.04538 as expected_tax,
    loan_amount + expected_tax + loan_amount * interest_rate / 100 * 90 / 365
        as expected_due_amount,
    due_at <> expected_due_at as due_at_wrong,
    abs(tax::decimal(20, 6) - loan_amount::decimal(20, 6) * 0.04538) > 0.05 as tax_wrong,
    abs(
        36500 * due_amount::decimal(20, 6)
        - loan_amount::decimal(20, 6) * (36500 * 1.04538 + 90 * interest_rate::bigint)
    ) > 36500 * 0.05 as due_amount_wrong
from loans l
join borrowers b using (user_id)
