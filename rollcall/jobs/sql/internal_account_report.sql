select cast(created_at at time zone 'UTC' as date) as created_date,
       count(*) filter (where is_internal) as internal,
       count(*) filter (where not is_internal) as external,
       count(*) filter (where is_internal is null) as unflagged,
       count(*) as total
from accounts
where created_at is not null
group by 1
