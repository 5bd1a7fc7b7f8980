-- The loan table after the newest sound staged versions (DuckDB)
with winners as (
    select * exclude (stage_id, staged_at)
    from staged_loans
    where loan_id is not null
        and user_id in (select user_id from borrowers)
        and coalesce(length(status), 0) <= 20
    qualify row_number() over (partition by loan_id order by staged_at desc, stage_id desc) = 1
)
select * from loans where loan_id not in (select loan_id from winners)
union all
select * from winners
