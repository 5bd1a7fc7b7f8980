-- Missing keys, repeated keys and overlong text (DuckDB)
select
    'staged_loans' as table_name,
    stage_id as row_key,
    'loan_id' as column_name,
    'repeated_key' as rule
from staged_loans where loan_id is not null qualify count(*) over (partition by loan_id) > 1
union all
select 'staged_loans', stage_id, 'loan_id', 'null_required'
from staged_loans where loan_id is null
union all
select 'staged_loans', stage_id, 'user_id', 'null_required'
from staged_loans where user_id is null
union all
select 'staged_loans', stage_id, 'status', 'too_long'
from staged_loans where length(status) > 20
union all
select 'borrowers', user_id, 'status', 'too_long'
from borrowers where length(status) > 20
union all
select 'borrowers', user_id, 'denied_reason', 'too_long'
from borrowers where length(denied_reason) > 200
union all
select 'loans', loan_id, 'status', 'too_long'
from loans where length(status) > 20
union all
select 'user_details', user_id, 'user_name', 'too_long'
from user_details where length(user_name) > 20
union all
select 'user_details', user_id, 'user_email', 'too_long'
from user_details where length(user_email) > 20
union all
select 'user_details', user_id, 'user_address', 'too_long'
from user_details where length(user_address) > 100
union all
select 'user_details', user_id, 'phone_number', 'too_long'
from user_details where length(phone_number) > 10
