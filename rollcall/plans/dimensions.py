"""Gold dimensions, each keyed by a deterministic hash of its natural key."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import calendar_attributes, date_spine
from rollcall.functions.keys import surrogate_key
from rollcall.operators.aggregates import add_sentinel_members
from rollcall.settings import Settings

# Channel members added to the listed campaigns so every fact row finds a
# match: (campaign_id, channel, partner). 'None' is the text None.
ORGANIC = ("__organic__", "Organic", "None")
UNKNOWN = ("__unknown__", "Unknown", "Unknown")


def build_dim_country(countries: DataFrame) -> DataFrame:
    return countries.select(
        surrogate_key("country_code").alias("country_key"),
        "country_code",
        "country_name",
        "region",
    )


def build_dim_platform(platforms: DataFrame) -> DataFrame:
    return platforms.select(
        surrogate_key("platform_code").alias("platform_key"),
        "platform_code",
        "platform_name",
        "platform_family",
    )


def build_dim_age_band(bands: DataFrame) -> DataFrame:
    return bands.select(
        surrogate_key("age_band_label").alias("age_band_key"),
        "age_band_label",
        F.col("min_age").cast("int").alias("min_age"),
        F.col("max_age").cast("int").alias("max_age"),
        F.col("is_minor").cast("boolean").alias("is_minor"),
        F.col("sort_order").cast("int").alias("sort_order"),
    )


def build_dim_channel(campaigns: DataFrame) -> DataFrame:
    members = add_sentinel_members(
        campaigns.select("campaign_id", "channel", "partner"), [ORGANIC, UNKNOWN]
    )
    return members.select(
        surrogate_key("campaign_id").alias("channel_key"), "campaign_id", "channel", "partner"
    )


def build_dim_date(spark: SparkSession, settings: Settings) -> DataFrame:
    """One row per day from the calendar start to as_of's date plus the look-ahead."""
    end = settings.as_of_date + timedelta(days=settings.calendar_days_ahead)
    return calendar_attributes(date_spine(spark, settings.calendar_start, end), "date_day")
