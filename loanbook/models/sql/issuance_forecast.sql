-- Each batch's log-linear trend, extended over the first half of 2024 (DuckDB)
with monthly as (
    select
        batch,
        date_diff('month', date '2024-01-01', l.created_at::date) as place,
        sum(loan_amount::decimal(28, 6)) as lent
    from loans l
    join borrowers b using (user_id)
    where l.created_at < timestamp '2024-01-01'
    group by all
    having lent > 0
), trends as (
    select
        batch,
        covar_pop(ln(lent), place) / var_pop(place) as slope,
        avg(ln(lent)) - slope * avg(place) as level,
        count(*) as months_used
    from monthly
    group by batch
    having count(*) >= 3
)
select
    batch,
    make_date(2024, 1 + ahead, 1) as month_start,
    exp(level + slope * ahead) as forecast_amount,
    exp(12 * slope) as yearly_factor,
    months_used
from (select *, unnest(range(6)) as ahead from trends)
