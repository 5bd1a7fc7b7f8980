-- Delivered lines per table, file and outcome (DuckDB)
with client_fields as (
    select
        *,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) as raw,
        [nullif(if(x like '"%', replace(x[2:-2], '""', '"'), x), '') for x in raw] as f,
        '^[+-]?\d+$' as an_integer,
        '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?$' as a_time
    from borrower_lines
), client_values as (
    select
        *,
        try_cast(regexp_extract(f[1], an_integer) as bigint) as user_id,
        try_cast(left(regexp_extract(f[2], a_time), 26) as timestamp) as created_at,
        f[3] as status,
        try_cast(regexp_extract(f[4], an_integer) as int) as batch,
        try_cast(regexp_extract(f[5], an_integer) as bigint) as credit_limit,
        try_cast(regexp_extract(f[6], an_integer) as int) as interest_rate,
        f[7] as denied_reason,
        try_cast(left(regexp_extract(f[8], a_time), 26) as timestamp) as denied_at
    from client_fields
), client_checks as (
    select *, case
        when line in (
            '',
            'user_id,created_at,status,batch,credit_limit,'
                || 'interest_rate,denied_reason,denied_at'
        ) then 'skipped'
        when len(raw) <> 8
            or array_to_string(raw, ',') <> line
            or (f[1] is not null and user_id is null)
            or (f[2] is not null and created_at is null)
            or (f[4] is not null and batch is null)
            or (f[5] is not null and credit_limit is null)
            or (f[6] is not null and interest_rate is null)
            or (f[8] is not null and denied_at is null)
            then 'malformed'
        when user_id is null or created_at is null then 'null_required'
        when length(status) > 20 or length(denied_reason) > 200 then 'too_long'
    end as fault
    from client_values
), loan_fields as (
    select
        *,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) as raw,
        [nullif(if(x like '"%', replace(x[2:-2], '""', '"'), x), '') for x in raw] as f,
        '^[+-]?\d+$' as an_integer,
        '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$' as a_number,
        '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?$' as a_time
    from loan_lines
), loan_values as (
    select
        *,
        try_cast(regexp_extract(f[1], an_integer) as bigint) as user_id,
        try_cast(regexp_extract(f[2], an_integer) as bigint) as loan_id,
        try_cast(left(regexp_extract(f[3], a_time), 26) as timestamp) as created_at,
        try_cast(left(regexp_extract(f[4], a_time), 26) as timestamp) as due_at,
        try_cast(left(regexp_extract(f[5], a_time), 26) as timestamp) as paid_at,
        f[6] as status,
        try_cast(regexp_extract(f[7], a_number) as double) as loan_amount,
        try_cast(regexp_extract(f[8], a_number) as double) as tax,
        try_cast(regexp_extract(f[9], a_number) as double) as due_amount,
        try_cast(regexp_extract(f[10], a_number) as double) as amount_paid
    from loan_fields
), loan_checks as (
    select *, case
        when line in (
            '',
            'user_id,loan_id,created_at,due_at,paid_at,'
                || 'status,loan_amount,tax,due_amount,amount_paid'
        ) then 'skipped'
        when len(raw) <> 10
            or array_to_string(raw, ',') <> line
            or (f[1] is not null and user_id is null)
            or (f[2] is not null and loan_id is null)
            or (f[3] is not null and created_at is null)
            or (f[4] is not null and due_at is null)
            or (f[5] is not null and paid_at is null)
            or (f[7] is not null and isfinite(loan_amount) is not true)
            or (f[8] is not null and isfinite(tax) is not true)
            or (f[9] is not null and isfinite(due_amount) is not true)
            or (f[10] is not null and isfinite(amount_paid) is not true)
            then 'malformed'
        when user_id is null or loan_id is null then 'null_required'
        when length(status) > 20 then 'too_long'
    end as fault
    from loan_values
), client_outcomes as (
    select user_id, file_name, case
        when fault is not null then fault
        when user_id in (select user_id from borrowers)
            or row_number() over (partition by user_id, fault order by line_id) > 1
            then 'duplicate_key'
        else 'loaded'
    end as outcome
    from client_checks
), clients as (
    select user_id from borrowers
    union all
    select user_id from client_outcomes where outcome = 'loaded'
), loan_outcomes as (
    select file_name, case
        when fault is not null then fault
        when not has_client then 'unknown_client'
        when loan_id in (select loan_id from loans)
            or row_number() over (partition by loan_id, fault, has_client order by line_id) > 1
            then 'duplicate_key'
        else 'loaded'
    end as outcome
    from (select *, user_id in (select user_id from clients) as has_client from loan_checks)
)
select 'borrowers' as table_name, file_name, outcome, count(*) as line_count
from client_outcomes
group by all
union all
select 'loans', file_name, outcome, count(*) from loan_outcomes group by all
