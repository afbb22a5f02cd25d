"""Silver: one clean, standardised row per real player.

Steps, in this order: keep rows with a player id and a sign-up time, keep
each player's earliest copy, standardise the columns, drop internal accounts.
Dropping internal accounts after the dedup matters: an account whose earliest
copy is internal stays out even when a later copy is not flagged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.text import alias_map, normalize_text
from rollcall.operators.clean import exclude_flagged, null_out_of_range, valid_rows
from rollcall.operators.dedup import dedup_first
from rollcall.operators.joins import resolve_code
from rollcall.sources.storage import FEW_KEYS, MANY_KEYS, mark_possible, read_back, write_table

REQUIRED = ("player_id", "created_at")
# Quarantine rules for rows missing a required column, in order: the first
# failed rule names the reason.
QUARANTINE_RULES = [("player_id", "missing_player_id"), ("created_at", "missing_created_at")]
DEDUP_ORDER = ("created_at", "_ingested_at", "_source_file")
# Bronze columns that silver reads.
BRONZE_COLUMNS = (
    "player_id",
    "created_at",
    "platform",
    "country_code",
    "country_source",
    "birth_year",
    "campaign_id",
    "app_version",
    "is_internal",
    "consent_analytics",
    "_ingested_at",
    "_source_file",
)
# Earliest birth year accepted; later bounds come from the sign-up year.
MIN_BIRTH_YEAR = 1900

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("platform_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country_source", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("is_internal", T.BooleanType()),
        T.StructField("consent_analytics", T.BooleanType()),
        T.StructField("_bronze_ingested_at", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_loaded_at", T.TimestampType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]


def _valid_copies(bronze: DataFrame) -> DataFrame:
    cols = [c for c in (*BRONZE_COLUMNS, "_loaded_at") if c in bronze.columns]
    return valid_rows(bronze.select(*cols), REQUIRED)


def kept_copies(bronze: DataFrame) -> DataFrame:
    """Each valid player's earliest bronze copy, before standardisation, with the time it was stored where the rows have one."""
    return dedup_first(_valid_copies(bronze), "player_id", DEDUP_ORDER)


def kept_copies_in_place(bronze: DataFrame, scratch: str) -> DataFrame:
    """The rows of ``kept_copies``, of which only those move whose player may have several copies.

    Short hashes of the ids are counted first, and those that repeat are written
    to ``scratch``. Two players who share one are still told apart by their ids.
    """
    valid = _valid_copies(bronze).withColumn("_id_hash", F.xxhash64("player_id"))
    found = valid.groupBy("_id_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_id_hash")
    write_table(found, scratch)
    repeated = read_back(bronze.sparkSession, scratch, found)
    marked = mark_possible(valid, repeated, "_id_hash", min(max(repeated.count(), FEW_KEYS), MANY_KEYS)).drop("_id_hash")
    copies = dedup_first(marked.where("_possible").drop("_possible"), "player_id", DEDUP_ORDER)
    return marked.where("not _possible").drop("_possible").unionByName(copies)


def standardize(rows: DataFrame, countries: DataFrame, loaded_at: datetime | None) -> DataFrame:
    """Typed, standardised silver columns for bronze-shaped rows.

    ``is_internal`` is carried (NULL read as false) so the caller decides
    whether to filter on it. Rows that carry the time they were stored keep it;
    others were loaded at ``loaded_at``.
    """
    loaded = F.col("_loaded_at") if "_loaded_at" in rows.columns else F.lit(loaded_at).cast("timestamp")
    ts = F.col("created_at").cast("timestamp")
    resolved = resolve_code(rows, "country_code", countries, out_col="_country")
    return resolved.select(
        F.col("player_id").cast("string").alias("player_id"),
        ts.alias("registered_at"),
        F.to_date(ts).alias("registration_date"),
        alias_map("platform").alias("platform_code"),
        F.col("_country").alias("country_code"),
        normalize_text("country_source", lower=True, default="unknown").alias("country_source"),
        null_out_of_range("birth_year", MIN_BIRTH_YEAR, F.year(ts)).alias("birth_year"),
        normalize_text("campaign_id", trim=True, blank_to_null=True).alias("campaign_id"),
        F.col("app_version").cast("string").alias("app_version"),
        F.coalesce(F.col("is_internal").cast("boolean"), F.lit(False)).alias("is_internal"),
        F.col("consent_analytics").cast("boolean").alias("consent_analytics"),
        F.col("_ingested_at").alias("_bronze_ingested_at"),
        F.col("_source_file"),
        loaded.alias("_loaded_at"),
    )


def build_silver(bronze: DataFrame, countries: DataFrame, as_of: datetime) -> DataFrame:
    """Full load: one standardised row per real player from every bronze row given."""
    return silver_of(kept_copies(bronze), countries, as_of)


def silver_of(kept: DataFrame, countries: DataFrame, as_of: datetime) -> DataFrame:
    """Silver from each player's earliest copy (``kept_copies``)."""
    return exclude_flagged(standardize(kept, countries, as_of), "is_internal")


def bronze_until(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Bronze as it stood at ``cutoff``: rows ingested at or before it."""
    return bronze.where(F.col("_ingested_at") <= F.lit(cutoff))


def silver_as_of(bronze: DataFrame, countries: DataFrame, cutoff: datetime) -> DataFrame:
    """Silver rebuilt from the bronze rows ingested by ``cutoff``, loaded at ``cutoff``."""
    return build_silver(bronze_until(bronze, cutoff), countries, cutoff)
