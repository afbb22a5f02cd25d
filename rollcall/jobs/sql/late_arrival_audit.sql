select player_id,
       created_at at time zone 'UTC' as created_at,
       _ingested_at at time zone 'UTC' as _ingested_at,
       _source_file,
       (epoch_us(_ingested_at) - epoch_us(created_at)) / 3600000000.0 as delay_hours
from raw_registrations
where created_at is not null
  and epoch_us(_ingested_at) - epoch_us(created_at) > 3 * 86400000000
