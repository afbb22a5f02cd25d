select
    case when player_id is null then 'missing_player_id' else 'missing_created_at' end as quarantine_reason,
    player_id,
    created_at at time zone 'UTC' as created_at,
    _ingested_at at time zone 'UTC' as _ingested_at,
    _source_file
from raw_registrations
where player_id is null or created_at is null
