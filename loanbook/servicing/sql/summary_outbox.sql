-- The operations summary of 25 January 2024 in the standard wording (DuckDB)
with activity as (
    select
        count(*) filter (created_at > timestamp '2023-11-16') as issued,
        sum(loan_amount::decimal(28, 6)) filter (created_at > timestamp '2023-11-16') as lent,
        count(*) filter (paid_at > timestamp '2023-11-16') as repaid,
        sum(amount_paid::decimal(28, 6)) filter (paid_at > timestamp '2023-11-16') as received
    from loans
)
select
    'ops@lender.test' as recipient,
    'Weekly Loan Operations Summary' as subject,
    'For Operations, 2024-01-25: '
        || issued || ' issued, ' || coalesce(round(lent, 2)::varchar, 'n/a') || ' lent; '
        || repaid || ' repaid, ' || coalesce(round(received, 2)::varchar, 'n/a') || ' received.'
        as body,
    'overall_summary,overall_summary_monthly' as attachments
from activity
