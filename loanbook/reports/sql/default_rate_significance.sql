-- Pearson's test of default against interest rate and against batch, cell by cell (DuckDB)
with known as (
    select interest_rate, batch, l.status from loans l join borrowers b using (user_id)
), levels as (
    select factor, level, count(*) as issued, count(*) filter (status = 'default') as defaulted
    from known unpivot (level for factor in (interest_rate, batch))
    group by all
), cells as (
    select *, issued * sum(defaulted) over whole / sum(issued) over whole as expected
    from levels
    window whole as (partition by factor)
)
select
    factor,
    coalesce(sum(issued), 0)::bigint as loan_count,
    count(level) as level_count,
    case when level_count > 1 and sum(defaulted) between 1 and loan_count - 1 then sum(
        (defaulted - expected) ^ 2 / expected
        + ((issued - defaulted) - (issued - expected)) ^ 2 / (issued - expected)
    ) end as chi_square,
    sqrt(chi_square / loan_count) as cramers_v
from (values ('interest_rate'), ('batch')) factors (factor)
left join cells using (factor)
group by factor
