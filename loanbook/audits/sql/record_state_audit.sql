-- Statuses that are unknown or contradict their dates (DuckDB)
select 'borrowers' as table_name, user_id as row_key, 'unknown_status' as rule from borrowers
where coalesce(status, '') not in ('approved', 'denied')
union all
select 'borrowers', user_id, 'stray_denial' from borrowers
where status is distinct from 'denied' and (denied_reason is not null or denied_at is not null)
union all
select 'borrowers', user_id, 'denial_undated' from borrowers
where status = 'denied' and denied_at is null
union all
select 'loans', loan_id, 'unknown_status' from loans
where coalesce(status, '') not in ('paid', 'default', 'ongoing')
union all
select 'loans', loan_id, 'stray_paid_at' from loans
where status is distinct from 'paid' and paid_at is not null
union all
select 'loans', loan_id, 'paid_undated' from loans where status = 'paid' and paid_at is null
union all
select 'loans', loan_id, 'paid_before_issue' from loans where paid_at < created_at
