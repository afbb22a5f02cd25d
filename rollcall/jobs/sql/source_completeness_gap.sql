select cast(created_at at time zone 'UTC' as date) as created_date,
       count(*) as missing_rows,
       count(*) filter (where not coalesce(is_internal, false)) as missing_real
from accounts a
where player_id is not null
  and not exists (select 1 from raw_registrations r where r.player_id = a.player_id)
group by 1
