select
    case when player_id is null then 'missing_player_id' else 'missing_created_at' end as quarantine_reason,
    player_id,
    created_at at time zone 'UTC' as created_at,
    platform, country_code, country_source, birth_year, campaign_id, app_version,
    is_internal, consent_analytics, referral_code,
    _ingested_at at time zone 'UTC' as _ingested_at,
    _source_file, ingest_date
from raw_registrations
where (player_id is null or created_at is null)
  and _ingested_at >= timestamptz '2024-06-01 00:00:00+00'
