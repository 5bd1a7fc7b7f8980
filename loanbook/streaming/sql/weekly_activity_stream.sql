-- Loans issued and settled per week from Thursday (DuckDB)
select
    (date_trunc('week', ts - interval 3 day) + interval 3 day)::date as week_start,
    count(*) filter (kind = 'issued') as loan_issued,
    sum(amount) filter (kind = 'issued') as total_issued_amount,
    count(*) filter (kind = 'paid') as loan_paid,
    sum(amount) filter (kind = 'paid') as total_paid_amount
from (select distinct * from loan_events)
where kind in ('issued', 'paid') and ts is not null
group by all
