-- Accounts connected by shared emails or phones, by passing lower ids along links (DuckDB)
with recursive contacts as (
    select
        user_id,
        nullif(lower(trim(user_email, ' ')), '') as email,
        nullif(nullif(trim(phone_number, ' '), ''), '0000000000') as phone
    from user_details
), spokes as (
    select user_id, min(user_id) over (partition by channel, contact) as hub
    from contacts unpivot (contact for channel in (email, phone))
), links (here, there) as (
    select user_id, hub from spokes
    union
    select hub, user_id from spokes
), reach (user_id, other) as (
    select user_id, user_id from contacts
    union
    select there, other from reach join links on here = user_id where other < there
), members as (
    select
        user_id,
        min(other) as group_id,
        user_id in (select user_id from loans where status = 'default') as has_defaulted
    from reach
    group by user_id
)
select
    user_id,
    group_id,
    count(*) over whole_group as group_size,
    count(*) filter (has_defaulted) over whole_group as group_defaulters
from members
window whole_group as (partition by group_id)
