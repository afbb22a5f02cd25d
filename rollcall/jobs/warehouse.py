"""Jobs that build the warehouse tables from a folder of named Parquet tables.

Each job has the signature ``job(spark, tables_dir, settings=DEFAULT)`` and
returns a DataFrame. The folder holds ``raw_registrations`` (bronze),
``accounts`` (the source) and the four lookups ``country_codes``,
``platforms``, ``age_bands`` and ``campaigns``. A job that builds a table
replaces it in place: ``table`` finds what its last run left.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.clean import quarantine_rows
from rollcall.operators.dedup import first_per_key
from rollcall.plans import marts
from rollcall.plans.silver import QUARANTINE_RULES
from rollcall.plans import silver as silver_plan
from rollcall.plans.dimensions import (
    build_dim_age_band as dim_age_band_plan,
    build_dim_channel as dim_channel_plan,
    build_dim_country as dim_country_plan,
    build_dim_date as dim_date_plan,
    build_dim_platform as dim_platform_plan,
)
from rollcall.session import lasting_dir, use_utc
from rollcall.settings import DEFAULT, UTC, Settings
from rollcall.sources.storage import VersionedTable
from rollcall.sources.tables import Inputs

# Default point in time for rebuilding silver as it stood then (audits, backfills).
AUDIT_CUTOFF = datetime(2024, 4, 1, 0, 0, 0, tzinfo=UTC)


def table(spark: SparkSession, tables_dir: str, name: str) -> VersionedTable:
    """The table ``name`` that the jobs over ``tables_dir`` keep replacing."""
    return VersionedTable(spark, f"{lasting_dir(spark, 'tables', tables_dir)}/{name}")


def inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    use_utc(spark)
    return Inputs(spark, tables_dir)


def gold(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> marts.Gold:
    """Silver, dimensions and fact of one build over the folder's tables."""
    t = inputs(spark, tables_dir)
    return marts.build_gold(
        spark, t.raw_registrations, t.country_codes, t.platforms, t.age_bands, t.campaigns, settings
    )


def silver(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Silver as a plan (not written)."""
    t = inputs(spark, tables_dir)
    return silver_plan.build_silver(t.raw_registrations, t.country_codes, settings.as_of)


def build_silver(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Full load of silver: one standardised row per real player from all bronze rows.

    Written partitioned by registration_date in place of the last load, and read back.
    """
    return table(spark, tables_dir, "silver").replace(silver(spark, tables_dir, settings), ["registration_date"])


def silver_as_of(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT, cutoff: datetime = AUDIT_CUTOFF
) -> DataFrame:
    """Silver as it stood at ``cutoff``, rebuilt from the bronze rows ingested by then."""
    t = inputs(spark, tables_dir)
    return silver_plan.silver_as_of(t.raw_registrations, t.country_codes, cutoff)


def build_dim_country(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Country dimension keyed by the MD5 of the country code; rebuilt each run."""
    return table(spark, tables_dir, "dim_country").replace(dim_country_plan(inputs(spark, tables_dir).country_codes))


def build_dim_platform(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Platform dimension keyed by the MD5 of the platform code; rebuilt each run."""
    return table(spark, tables_dir, "dim_platform").replace(dim_platform_plan(inputs(spark, tables_dir).platforms))


def build_dim_age_band(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Age band dimension keyed by the MD5 of the band label; rebuilt each run."""
    return table(spark, tables_dir, "dim_age_band").replace(dim_age_band_plan(inputs(spark, tables_dir).age_bands))


def build_dim_channel(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Channel dimension: listed campaigns plus organic and unknown members; rebuilt each run."""
    return table(spark, tables_dir, "dim_channel").replace(dim_channel_plan(inputs(spark, tables_dir).campaigns))


def build_dim_date(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Calendar dimension from the calendar start to a year after the run date."""
    use_utc(spark)
    return table(spark, tables_dir, "dim_date").replace(dim_date_plan(spark, settings))


def build_fact_registrations(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Registration fact: one row per silver player, hashed keys only; rebuilt each run."""
    return table(spark, tables_dir, "fact_registrations").replace(gold(spark, tables_dir, settings).fact)


def daily_registrations_suppressed(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Dashboard table: daily registrations by region, country, platform, age band and
    channel, with counts under the minimum cell size hidden; rebuilt each run."""
    g = gold(spark, tables_dir, settings)
    return table(spark, tables_dir, "daily_registrations").replace(marts.daily_aggregate(g, settings.min_cell_size))


def run_status_row(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One status row: latest fact date, latest sign-up, player total and build time."""
    return marts.status_row(gold(spark, tables_dir, settings), settings)


def quarantine_registrations(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Recent bronze rows with no player id or sign-up time, with the reason; rebuilt each run."""
    t = inputs(spark, tables_dir)
    since = settings.midnight_days_before(settings.quarantine_retention_days)
    return table(spark, tables_dir, "quarantine").replace(quarantine_rows(t.raw_registrations, QUARANTINE_RULES, since))


def latest_ingested_copy(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each player's most recently ingested bronze copy, all bronze columns unchanged."""
    bronze = inputs(spark, tables_dir).raw_registrations
    order = [("_ingested_at", "desc"), ("_source_file", "desc"), ("created_at", "desc")]
    return first_per_key(bronze.where("player_id IS NOT NULL"), "player_id", order)
