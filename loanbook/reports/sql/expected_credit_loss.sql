-- Expected loss on ongoing loans per batch and interest rate (DuckDB)
with known as (
    select
        batch,
        interest_rate,
        l.status,
        coalesce(due_amount, 0)::decimal(28, 6) as due,
        coalesce(amount_paid, 0)::decimal(28, 6) as paid,
        l.status in ('paid', 'default') and due_at <= timestamp '2024-01-25' as matured
    from loans l
    join borrowers b using (user_id)
)
select
    batch,
    interest_rate,
    count(*) filter (status = 'ongoing') as ongoing_cnt,
    (sum(due) filter (status = 'ongoing'))::double as ongoing_due,
    count(*) filter (matured) as matured_cnt,
    100 * sum(if(matured and status = 'default', due - paid, 0))
        / nullif(sum(due) filter (matured), 0) as loss_rate,
    loss_rate / 100 * ongoing_due as expected_loss
from known
group by batch, interest_rate
having ongoing_cnt > 0
