select 'player_id' as column_name, (min(_ingested_at) filter (where player_id is not null)) at time zone 'UTC' as first_filled_at, count(player_id) as filled_rows from raw_registrations
union all
select 'created_at' as column_name, (min(_ingested_at) filter (where created_at is not null)) at time zone 'UTC' as first_filled_at, count(created_at) as filled_rows from raw_registrations
union all
select 'platform' as column_name, (min(_ingested_at) filter (where platform is not null)) at time zone 'UTC' as first_filled_at, count(platform) as filled_rows from raw_registrations
union all
select 'country_code' as column_name, (min(_ingested_at) filter (where country_code is not null)) at time zone 'UTC' as first_filled_at, count(country_code) as filled_rows from raw_registrations
union all
select 'country_source' as column_name, (min(_ingested_at) filter (where country_source is not null)) at time zone 'UTC' as first_filled_at, count(country_source) as filled_rows from raw_registrations
union all
select 'birth_year' as column_name, (min(_ingested_at) filter (where birth_year is not null)) at time zone 'UTC' as first_filled_at, count(birth_year) as filled_rows from raw_registrations
union all
select 'campaign_id' as column_name, (min(_ingested_at) filter (where campaign_id is not null)) at time zone 'UTC' as first_filled_at, count(campaign_id) as filled_rows from raw_registrations
union all
select 'app_version' as column_name, (min(_ingested_at) filter (where app_version is not null)) at time zone 'UTC' as first_filled_at, count(app_version) as filled_rows from raw_registrations
union all
select 'is_internal' as column_name, (min(_ingested_at) filter (where is_internal is not null)) at time zone 'UTC' as first_filled_at, count(is_internal) as filled_rows from raw_registrations
union all
select 'consent_analytics' as column_name, (min(_ingested_at) filter (where consent_analytics is not null)) at time zone 'UTC' as first_filled_at, count(consent_analytics) as filled_rows from raw_registrations
union all
select 'referral_code' as column_name, (min(_ingested_at) filter (where referral_code is not null)) at time zone 'UTC' as first_filled_at, count(referral_code) as filled_rows from raw_registrations
union all
select '_ingested_at' as column_name, (min(_ingested_at) filter (where _ingested_at is not null)) at time zone 'UTC' as first_filled_at, count(_ingested_at) as filled_rows from raw_registrations
union all
select '_source_file' as column_name, (min(_ingested_at) filter (where _source_file is not null)) at time zone 'UTC' as first_filled_at, count(_source_file) as filled_rows from raw_registrations
union all
select 'ingest_date' as column_name, (min(_ingested_at) filter (where ingest_date is not null)) at time zone 'UTC' as first_filled_at, count(ingest_date) as filled_rows from raw_registrations
