-- Broken lending rules, by comparing each loan with all earlier loans of its client (DuckDB)
with known as (
    select l.*, credit_limit, b.status as client_status, denied_at
    from loans l
    join borrowers b using (user_id)
), pairs as (
    select l.loan_id, l.user_id, l.created_at, e.status, e.due_at, e.paid_at
    from known l
    join known e using (user_id)
    where e.created_at < l.created_at or (e.created_at = l.created_at and e.loan_id < l.loan_id)
)
select loan_id, user_id, 'over_limit' as rule from known where loan_amount > credit_limit
union
select loan_id, user_id, 'after_denial' from known
where client_status = 'denied' and created_at > denied_at
union
select loan_id, user_id, 'after_default' from pairs
where status = 'default' and due_at <= created_at
union
select loan_id, user_id, 'second_open_loan' from pairs where coalesce(paid_at, due_at) > created_at
