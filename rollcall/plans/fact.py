"""Gold fact: one row per silver player, with hashed keys and no raw id or birth year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import age_at_event, date_key
from rollcall.functions.keys import salted_hash, surrogate_key
from rollcall.operators.joins import band_join, resolve_member
from rollcall.plans.dimensions import ORGANIC, UNKNOWN

FACT_COLUMNS = [
    "player_key",
    "date_key",
    "platform_key",
    "country_key",
    "age_band_key",
    "channel_key",
    "registration_date",
    "consent_analytics",
]


def build_fact(silver: DataFrame, bands: DataFrame, campaigns: DataFrame, salt: str) -> DataFrame:
    """Fact rows for silver rows.

    The age band comes from a range join on the sign-up age, the channel member
    from the campaign list (NULL -> organic, unlisted -> unknown), and every
    key is a hash, so the dimensions are never joined here.
    """
    prepared = silver.select(
        "player_id",
        "registration_date",
        "platform_code",
        "country_code",
        "campaign_id",
        "consent_analytics",
        age_at_event("registered_at", "birth_year").alias("_age"),
    )
    banded = band_join(prepared, "_age", bands, out_col="_band")
    member = resolve_member(
        banded, "campaign_id", campaigns, "campaign_id", ORGANIC[0], UNKNOWN[0], out_col="_member"
    )
    return member.select(
        salted_hash("player_id", salt, silver.sparkSession).alias("player_key"),
        date_key("registration_date").alias("date_key"),
        surrogate_key("platform_code").alias("platform_key"),
        surrogate_key("country_code").alias("country_key"),
        surrogate_key("_band").alias("age_band_key"),
        surrogate_key("_member").alias("channel_key"),
        F.col("registration_date"),
        F.col("consent_analytics"),
    )
