select
    player_id,
    created_at at time zone 'UTC' as created_at,
    platform, country_code, country_source, birth_year, campaign_id, app_version,
    is_internal, consent_analytics, referral_code,
    _ingested_at at time zone 'UTC' as _ingested_at,
    _source_file, ingest_date
from raw_registrations
where player_id is not null
qualify row_number() over (
    partition by player_id
    order by _ingested_at desc, _source_file desc, created_at desc nulls last,
             platform nulls first, country_code nulls first, country_source nulls first,
             birth_year nulls first, campaign_id nulls first, app_version nulls first,
             is_internal nulls first, consent_analytics nulls first, referral_code nulls first,
             ingest_date nulls first
) = 1
