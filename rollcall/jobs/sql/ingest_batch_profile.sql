with flagged as (
    select r.*,
           exists (
               select 1 from raw_registrations e
               where e.player_id = r.player_id
                 and (e._ingested_at < r._ingested_at
                      or (e._ingested_at = r._ingested_at and e._source_file < r._source_file))
           ) as is_repeat
    from raw_registrations r
)
select _source_file,
       min(ingest_date) as ingest_date,
       min(_ingested_at) at time zone 'UTC' as _ingested_at,
       count(*) as rows,
       count(*) filter (where player_id is null) as null_ids,
       count(*) filter (where created_at is null) as null_created,
       count(*) filter (where is_repeat) as repeat_rows,
       min(created_at) at time zone 'UTC' as min_created,
       max(created_at) at time zone 'UTC' as max_created
from flagged
group by _source_file
