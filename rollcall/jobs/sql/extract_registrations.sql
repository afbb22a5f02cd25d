select player_id, created_at at time zone 'UTC' as created_at, platform, country_code, country_source,
       birth_year, campaign_id, app_version, is_internal, consent_analytics, referral_code
from accounts
where created_at >= timestamptz '2024-01-01 00:00:00+00'
  and created_at < timestamptz '2024-07-01 08:00:00+00'
