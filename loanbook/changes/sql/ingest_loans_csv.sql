-- The first sound CSV line of each loan (DuckDB)
with loan_fields as (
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
)
select
    user_id, loan_id, created_at, due_at, paid_at, status, loan_amount, tax, due_amount, amount_paid
from loan_checks
where fault is null
qualify row_number() over (partition by loan_id order by line_id) = 1
