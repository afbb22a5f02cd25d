"""Audits of the landing, bronze and silver data: duplicates, late rows, gaps, drift, unmapped values.

Per-player facts are computed with grouped aggregates (partially aggregated
before the shuffle) and joined back where needed, rather than with windows
over the player id: one id (for example the empty string) may hold a large
share of all rows, and a window would put all of them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import age_at_event
from rollcall.functions.text import alias_map
from rollcall.jobs.warehouse import build_silver, inputs, silver
from rollcall.operators.clean import exclude_flagged, quarantine_rows
from rollcall.operators.joins import code_mapping
from rollcall.plans.silver import MIN_BIRTH_YEAR, QUARANTINE_RULES, kept_copies, standardize
from rollcall.settings import DEFAULT, Settings

# Bronze attributes compared between copies of one player.
COPY_ATTRIBUTES = (
    "platform",
    "country_code",
    "country_source",
    "birth_year",
    "campaign_id",
    "app_version",
    "is_internal",
    "consent_analytics",
    "referral_code",
)
# Bronze rows ingested longer than this after the sign-up are beyond the lookback.
LATE_AFTER_DAYS = 3


def _hours_between(later: Column, earlier: Column) -> Column:
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3.6e9)).cast("double")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def dedup_audit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Players with several valid bronze copies: copies, files, and whether the kept copy
    differs from the latest one."""
    bronze = inputs(spark, tables_dir).raw_registrations
    attrs = [c for c in COPY_ATTRIBUTES if c in bronze.columns]
    valid = bronze.where(F.col("player_id").isNotNull() & F.col("created_at").isNotNull())
    kept = F.min(F.struct("created_at", "_ingested_at", "_source_file", *attrs))
    latest = F.max(F.struct("_ingested_at", "_source_file", "created_at", *attrs))
    per_player = valid.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_source_file").alias("files"),
        kept.alias("_kept"),
        latest.alias("_latest"),
    ).where(F.col("copies") >= 2)
    same = None
    for a in attrs:
        eq = _same(F.col(f"_kept.{a}"), F.col(f"_latest.{a}"))
        same = eq if same is None else same & eq
    return per_player.select(
        "player_id",
        F.col("copies").cast("bigint"),
        F.col("files").cast("bigint"),
        (~same).alias("changed"),
    )


def late_arrival_audit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Bronze rows ingested more than three days after their sign-up (repeats kept)."""
    bronze = inputs(spark, tables_dir).raw_registrations
    delay = F.unix_micros("_ingested_at") - F.unix_micros("created_at")
    late = bronze.where(F.col("created_at").isNotNull() & (delay > F.lit(LATE_AFTER_DAYS * 86_400_000_000)))
    return late.select(
        "player_id",
        "created_at",
        "_ingested_at",
        "_source_file",
        _hours_between(F.col("_ingested_at"), F.col("created_at")).alias("delay_hours"),
    )


def source_completeness_gap(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Source accounts whose id never reached bronze, per creation date (NULL date kept)."""
    t = inputs(spark, tables_dir)
    landed = t.raw_registrations.select("player_id").where(F.col("player_id").isNotNull()).distinct()
    missing = t.accounts.where(F.col("player_id").isNotNull()).join(landed, "player_id", "left_anti")
    return missing.groupBy(F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("missing_rows"),
        F.count_if(~F.coalesce(F.col("is_internal"), F.lit(False))).cast("bigint").alias("missing_real"),
    )


def source_drift_players(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Players whose current source values differ from silver (flagged internal since, other
    platform, country or consent). Only ids held by exactly one source row are compared."""
    t = inputs(spark, tables_dir)
    cols = ["created_at", "platform", "country_code", "country_source", "birth_year", "campaign_id",
            "app_version", "is_internal", "consent_analytics"]
    single = (
        t.accounts.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.any_value(F.struct(*cols)).alias("_row"))
        .where(F.col("_rows") == 1)
        .select("player_id", *[F.col(f"_row.{c}").alias(c) for c in cols])
        .withColumn("_ingested_at", F.lit(None).cast("timestamp"))
        .withColumn("_source_file", F.lit(None).cast("string"))
    )
    current = standardize(single, t.country_codes, settings.as_of).select(
        "player_id",
        F.col("is_internal").alias("src_internal"),
        F.col("platform_code").alias("src_platform"),
        F.col("country_code").alias("src_country"),
        F.col("consent_analytics").alias("src_consent"),
    )
    s = silver(spark, tables_dir, settings)
    joined = s.join(current, "player_id")
    flags = joined.select(
        "player_id",
        F.col("src_internal").alias("now_internal"),
        (~_same(F.col("platform_code"), F.col("src_platform"))).alias("platform_changed"),
        (~_same(F.col("country_code"), F.col("src_country"))).alias("country_changed"),
        (~_same(F.col("consent_analytics"), F.col("src_consent"))).alias("consent_changed"),
    )
    return flags.where(
        F.col("now_internal") | F.col("platform_changed") | F.col("country_changed") | F.col("consent_changed")
    )


def _value_counts(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("player_id").cast("bigint").alias("players"),
    )


def unmapped_platform_spellings(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Raw platform values (NULL included) that standardise to 'unknown', with rows and players."""
    bronze = inputs(spark, tables_dir).raw_registrations
    return _value_counts(bronze.where(alias_map("platform") == F.lit("unknown")), "platform")


def unresolved_country_codes(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Raw country codes (NULL included) that match no alpha-2 or alpha-3 code, with rows and players."""
    t = inputs(spark, tables_dir)
    mapping = code_mapping(t.country_codes, ["country_code", "alpha3"], "country_code")
    norm = F.upper(F.trim(F.col("country_code")))
    unresolved = t.raw_registrations.join(mapping, norm == F.col("_code"), "left_anti")
    return _value_counts(unresolved, "country_code")


def unlisted_campaign_ids(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Space-trimmed campaign ids not in the campaign list (case-sensitive), with rows and players."""
    t = inputs(spark, tables_dir)
    trimmed = t.raw_registrations.select(F.trim("campaign_id").alias("campaign_id"), "player_id").where(
        F.col("campaign_id").isNotNull() & (F.col("campaign_id") != F.lit(""))
    )
    listed = t.campaigns.select("campaign_id").where(F.col("campaign_id").isNotNull())
    return _value_counts(trimmed.join(listed, "campaign_id", "left_anti"), "campaign_id")


def birth_year_rejections(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Silver-bound players whose birth year is missing, impossible, or beyond the oldest age band."""
    t = inputs(spark, tables_dir)
    rows = exclude_flagged(kept_copies(t.raw_registrations), "is_internal")
    top_age = t.age_bands.agg(F.max("max_age")).scalar()
    y = F.col("birth_year")
    age = age_at_event("created_at", "birth_year")
    outcome = (
        F.when(y.isNull(), "missing")
        .when(y < MIN_BIRTH_YEAR, "too_early")
        .when(y > F.year("created_at"), "future")
        .when(age > top_age, "over_120")
    )
    return (
        rows.select(outcome.alias("outcome"))
        .where(F.col("outcome").isNotNull())
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("players"))
    )


def ingest_batch_profile(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per landing file: rows, NULL ids and times, repeats of earlier files, sign-up time range.

    A row repeats when its player id was first landed by an earlier load, or
    by a file of the same load with a smaller path. Rows are counted per player
    and file first, so an id that many rows share, or lack, weighs one row a file.
    """
    load = F.struct("_ingested_at", "_source_file")
    copies = inputs(spark, tables_dir).raw_registrations.groupBy("player_id", "_ingested_at", "_source_file").agg(
        F.min("ingest_date").alias("ingest_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("created_at").isNull()).alias("null_created"),
        F.min("created_at").alias("min_created"),
        F.max("created_at").alias("max_created"),
    )
    repeated = F.col("player_id").isNotNull() & (load > F.min(load).over(Window.partitionBy("player_id")))
    return copies.withColumn("_repeated", repeated).groupBy("_source_file").agg(
        F.min("ingest_date").alias("ingest_date"),
        F.min("_ingested_at").alias("_ingested_at"),
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("player_id").isNull(), F.col("rows")).otherwise(0)).alias("null_ids"),
        F.sum("null_created").alias("null_created"),
        F.sum(F.when(F.col("_repeated"), F.col("rows")).otherwise(0)).alias("repeat_rows"),
        F.min("min_created").alias("min_created"),
        F.max("max_created").alias("max_created"),
    )


def column_arrival_report(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """For every bronze column: when it first carried data and how many rows carry it."""
    bronze = inputs(spark, tables_dir).raw_registrations
    cols = bronze.columns
    stats = bronze.agg(
        *[F.min(F.when(F.col(c).isNotNull(), F.col("_ingested_at"))).alias(f"_f{i}") for i, c in enumerate(cols)],
        *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_f{i}").alias("first_filled_at"),
                F.col(f"_n{i}").cast("bigint").alias("filled_rows"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return stats.select(F.explode(rows).alias("r")).select("r.*")


def referral_code_adoption(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per landing date: rows, rows carrying a referral code, and their share.

    The referral code was added to the source schema later; this shows the
    day the column started to carry data and how often it is filled since.
    """
    bronze = inputs(spark, tables_dir).raw_registrations
    filled = F.col("referral_code").isNotNull() & (F.trim("referral_code") != F.lit(""))
    daily = bronze.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(filled).cast("bigint").alias("with_referral"),
    )
    return daily.withColumn("share", (F.col("with_referral") / F.col("rows")).cast("double"))


def country_resolution_path(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per landing date: how raw country codes resolved (alpha-2, alpha-3, no match, missing)."""
    t = inputs(spark, tables_dir)
    mapping = code_mapping(t.country_codes, ["country_code", "alpha3"], "country_code")
    norm = F.upper(F.trim(F.col("country_code")))
    matched = t.raw_registrations.select("ingest_date", "country_code").join(mapping, norm == F.col("_code"), "left")
    by = F.col("_matched_by")
    return matched.groupBy("ingest_date").agg(
        F.count_if(by == 0).cast("bigint").alias("alpha2_rows"),
        F.count_if(by == 1).cast("bigint").alias("alpha3_rows"),
        F.count_if(by.isNull() & F.col("country_code").isNotNull()).cast("bigint").alias("unresolved_rows"),
        F.count_if(F.col("country_code").isNull()).cast("bigint").alias("missing_rows"),
    )


def quarantine_daily_trend(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Bronze rows rejected for a missing player id or sign-up time, per landing date and
    reason, over all loads (the quarantine table itself keeps only recent rows)."""
    bronze = inputs(spark, tables_dir).raw_registrations
    rejected = quarantine_rows(bronze, QUARANTINE_RULES)
    return rejected.groupBy("ingest_date", "quarantine_reason").agg(F.count(F.lit(1)).alias("rows"))


def silver_partition_health(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per silver date partition after a full build: rows, files and bytes on storage.

    Many small files per date slow every later read; this shows where the
    write's rebalancing leaves them. File sizes come from Spark's file
    metadata columns, so no file system listing is needed.
    """
    written = build_silver(spark, tables_dir, settings)
    files = written.select(
        "registration_date",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_size"),
    )
    per_file = files.groupBy("registration_date", "_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size")
    )
    return per_file.groupBy("registration_date").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("_size").cast("bigint").alias("bytes"),
    )
