-- Loans on which the book and the payment feed disagree (DuckDB)
with ledger as (
    select
        loan_id,
        round(coalesce(sum(amount::decimal(28, 6)) filter (kind = 'payment'), 0), 2)::double
            as ledger_paid
    from (select distinct * from loan_events)
    group by loan_id
), book as (
    select loan_id, round(coalesce(amount_paid, 0)::decimal(28, 6), 2)::double as book_paid
    from loans
)
select
    loan_id,
    case
        when book_paid is null then 'not_in_book'
        when ledger_paid is null then 'not_in_ledger'
        else 'amount_differs'
    end as finding,
    book_paid,
    ledger_paid
from book
full join ledger using (loan_id)
where book_paid is distinct from ledger_paid
