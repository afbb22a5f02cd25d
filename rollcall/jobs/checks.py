"""Data-quality jobs over the tables of one build. A returned row is a finding.

Error-level checks block publishing; the quarantine summary is a warning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.jobs.warehouse import QUARANTINE_RULES, gold, inputs, silver
from rollcall.operators.clean import quarantine_rows
from rollcall.operators.quality import check_freshness, quarantine_summary, reconcile_counts
from rollcall.plans import marts
from rollcall.plans.checks import aggregate_grain, dimension_checks, fact_checks, seed_checks, silver_checks
from rollcall.plans.feed import COUNTS, Feed
from rollcall.session import lasting_dir
from rollcall.settings import DEFAULT, Settings
from rollcall.sources.extract import source_daily_counts as source_counts_plan
from rollcall.sources.tables import LOOKUP_KEYS


def seed_key_checks(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """NULL or repeated keys in the four lookups, read with their declared types."""
    t = inputs(spark, tables_dir)
    return seed_checks({name: getattr(t, name) for name in LOOKUP_KEYS})


def freshness_check(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Grade the bronze table's newest load time: pass, warn after 26 h, error after 48 h."""
    t = inputs(spark, tables_dir)
    return check_freshness(
        t.raw_registrations,
        "raw_registrations",
        settings.as_of,
        settings.freshness_warn_hours,
        settings.freshness_error_hours,
    )


def source_daily_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The source's own count of real sign-ups per day over the last complete days.

    The counts are landed as a dated batch and loaded into bronze, once for each
    run time; what the batch holds is returned.
    """
    feed = Feed(spark, lasting_dir(spark, "source_counts", tables_dir))
    batch = feed.land_counts(inputs(spark, tables_dir).accounts, settings)
    feed.load(COUNTS, load_time=settings.as_of)
    return spark.read.schema("registration_date date, registration_count bigint").parquet(batch)


def source_snapshots(spark: SparkSession, tables_dir: str, settings: Settings) -> DataFrame:
    """The source counts landed by this run's extract, stamped with the run time."""
    counts = source_counts_plan(inputs(spark, tables_dir).accounts, settings.as_of, settings.reconcile_days)
    return counts.withColumn("_ingested_at", F.lit(settings.as_of).cast("timestamp"))


def reconcile_source_counts(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Days of the last complete week where fact counts drift from the source beyond tolerance."""
    g = gold(spark, tables_dir, settings)
    return reconcile_counts(
        source_snapshots(spark, tables_dir, settings),
        g.fact,
        settings.as_of,
        settings.reconcile_days,
        settings.reconcile_tolerance,
    )


def quarantine_warning_summary(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Recently quarantined bronze rows per rejection reason (a warning)."""
    t = inputs(spark, tables_dir)
    retention = settings.midnight_days_before(settings.quarantine_retention_days)
    quarantine = quarantine_rows(t.raw_registrations, QUARANTINE_RULES, retention)
    return quarantine_summary(quarantine, settings.midnight_days_before(settings.quarantine_warning_days))


def silver_quality_checks(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Error-level tests on silver."""
    t = inputs(spark, tables_dir)
    return silver_checks(silver(spark, tables_dir, settings), t.platforms, t.country_codes)


def fact_quality_checks(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Error-level tests on the fact and its foreign keys."""
    return fact_checks(gold(spark, tables_dir, settings))


def aggregate_grain_check(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Repeated (date, country, platform, age band, channel) cells in the daily aggregate."""
    g = gold(spark, tables_dir, settings)
    return aggregate_grain(marts.daily_aggregate(g, settings.min_cell_size))


def dimension_key_checks(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """NULL or repeated surrogate keys in the five dimensions."""
    return dimension_checks(gold(spark, tables_dir, settings))
