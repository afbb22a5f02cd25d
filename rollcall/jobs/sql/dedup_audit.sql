with valid as (
    select * from raw_registrations where player_id is not null and created_at is not null
),
counts as (
    select player_id, count(*) as copies, count(distinct _source_file) as files
    from valid group by player_id having count(*) >= 2
),
kept as (
    select * from valid
    qualify row_number() over (partition by player_id order by created_at, _ingested_at, _source_file, platform nulls first, country_code nulls first, country_source nulls first, birth_year nulls first, campaign_id nulls first, app_version nulls first, is_internal nulls first, consent_analytics nulls first, referral_code nulls first) = 1
),
latest as (
    select * from valid
    qualify row_number() over (
        partition by player_id order by _ingested_at desc, _source_file desc, created_at desc nulls last, platform desc nulls last, country_code desc nulls last, country_source desc nulls last, birth_year desc nulls last, campaign_id desc nulls last, app_version desc nulls last, is_internal desc nulls last, consent_analytics desc nulls last, referral_code desc nulls last) = 1
)
select c.player_id, c.copies, c.files, not (k.platform is not distinct from l.platform and k.country_code is not distinct from l.country_code and k.country_source is not distinct from l.country_source and k.birth_year is not distinct from l.birth_year and k.campaign_id is not distinct from l.campaign_id and k.app_version is not distinct from l.app_version and k.is_internal is not distinct from l.is_internal and k.consent_analytics is not distinct from l.consent_analytics and k.referral_code is not distinct from l.referral_code) as changed
from counts c join kept k using (player_id) join latest l using (player_id)
