-- Whether each client may borrow now (DuckDB)
with counted as (
    select
        b.user_id,
        b.status,
        credit_limit,
        count(*) filter (l.status = 'ongoing') as open_loans,
        count(*) filter (l.status = 'default') as defaulted_loans
    from borrowers b
    left join loans l using (user_id)
    group by all
)
select
    user_id,
    open_loans,
    defaulted_loans,
    case
        when status is distinct from 'approved' then 'not_approved'
        when defaulted_loans > 0 then 'has_default'
        when open_loans > 0 then 'has_open_loan'
        when credit_limit > 0 then 'eligible'
        else 'no_limit'
    end as decision,
    if(decision = 'eligible', credit_limit, 0) as available_amount
from counted
