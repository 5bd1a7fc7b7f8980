-- Each loan's state at every time it might have changed, kept where it did change (DuckDB)
with payments as (
    select distinct event_id, loan_id, ts, amount from loan_events where kind = 'payment'
),
moments as (
    select loan_id, unnest([created_at, due_at, paid_at]) as moment from loans
    union
    select loan_id, ts from payments
),
states as (
    select
        l.loan_id,
        l.user_id,
        moment,
        case when paid_at <= moment then 'paid' when due_at <= moment then 'default'
            else 'ongoing' end as status,
        (
            select round(coalesce(sum(p.amount::decimal(28, 6)), 0), 2)
            from payments p
            where p.loan_id = l.loan_id and p.ts <= moment
        ) as paid
    from loans l join moments using (loan_id)
    where moment between created_at and timestamp '2024-01-25'
),
changes as (
    select * from states
    qualify (status, paid) is distinct from
        lag((status, paid)) over (partition by loan_id order by moment)
)
select
    loan_id,
    row_number() over loan as version_no,
    user_id,
    moment as valid_from,
    lead(moment) over loan as valid_to,
    status,
    paid::double as amount_paid
from changes
window loan as (partition by loan_id order by moment)
