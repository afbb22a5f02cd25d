select ingest_date,
       case when player_id is null then 'missing_player_id' else 'missing_created_at' end as quarantine_reason,
       count(*) as rows
from raw_registrations
where player_id is null or created_at is null
group by 1, 2
