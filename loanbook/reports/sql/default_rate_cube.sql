-- Default rates for every subset of issue year, batch and interest rate (DuckDB)
select
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(years) = 0, 'years', null),
        if(grouping(batch) = 0, 'batch', null),
        if(grouping(interest_rate) = 0, 'interest_rate', null)
    ), ''), 'all') as grouped_by,
    years,
    batch,
    interest_rate,
    count(*) as loan_issued,
    count(distinct user_id) as client_count,
    coalesce(sum(loan_amount), 0) as issued_amount,
    count(*) filter (l.status = 'default') as default_cnt,
    100 * default_cnt / loan_issued as default_rate
from (select *, year(created_at)::int as years from loans) l
join borrowers b using (user_id)
group by cube (years, batch, interest_rate)
having count(*) > 0
