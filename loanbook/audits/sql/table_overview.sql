-- Nulls, distinct values and range of every stored column, with each cell taken as text (DuckDB)
with declared as (
    select 'borrowers' as table_name, column_name, column_type from (describe borrowers)
    union all
    select 'loans' as table_name, column_name, column_type from (describe loans)
    union all
    select 'user_details' as table_name, column_name, column_type from (describe user_details)
), cells as (
    select 'borrowers' as table_name, *, 1 as one
    from (select columns(*)::varchar from borrowers)
    unpivot include nulls (cell for column_name in (columns(*)))
    union all
    select 'loans' as table_name, *, 1 as one
    from (select columns(*)::varchar from loans)
    unpivot include nulls (cell for column_name in (columns(*)))
    union all
    select 'user_details' as table_name, *, 1 as one
    from (select columns(*)::varchar from user_details)
    unpivot include nulls (cell for column_name in (columns(*)))
), typed as (
    select
        *,
        if(column_type in ('BIGINT', 'INTEGER', 'DOUBLE'), cell, null)::double as number,
        if(column_type = 'TIMESTAMP', cell, null)::timestamp as moment,
        if(column_type = 'VARCHAR', cell, null) as words
    from declared
    left join cells using (table_name, column_name)
)
select
    table_name,
    column_name,
    count(one) as row_count,
    count(one) - count(cell) as null_count,
    count(distinct cell) as distinct_count,
    min(number) as min_number,
    max(number) as max_number,
    min(moment) as earliest,
    max(moment) as latest,
    max(length(words))::int as max_length
from typed
group by all
