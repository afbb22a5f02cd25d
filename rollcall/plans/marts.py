"""Gold marts: the star schema bundle, the suppressed daily aggregate and the status row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.aggregates import pipeline_status, sum_cells, suppress_small_cells
from rollcall.operators.joins import star_join
from rollcall.plans.dimensions import (
    build_dim_age_band,
    build_dim_channel,
    build_dim_country,
    build_dim_date,
    build_dim_platform,
)
from rollcall.plans.fact import build_fact
from rollcall.plans.silver import build_silver
from rollcall.settings import Settings

# Foreign keys of the fact, and the dimension attributes the marts read.
DIM_KEYS = ("country_key", "platform_key", "age_band_key", "channel_key")
AGGREGATE_DIMS = [
    "registration_date",
    "region",
    "country_name",
    "platform_family",
    "platform_name",
    "age_band_label",
    "age_band_sort",
    "channel",
]
AGGREGATE_KEY = ["registration_date", "country_name", "platform_name", "age_band_label", "channel"]


@dataclass
class Gold:
    """The gold tables of one build, as DataFrames."""

    silver: DataFrame
    fact: DataFrame
    dim_country: DataFrame
    dim_platform: DataFrame
    dim_age_band: DataFrame
    dim_channel: DataFrame
    dim_date: DataFrame

    def dims(self) -> list[tuple[DataFrame, str]]:
        """The four dimensions the aggregate joins, with their keys."""
        return [
            (self.dim_country.select("country_key", "country_name", "region"), "country_key"),
            (self.dim_platform.select("platform_key", "platform_name", "platform_family"), "platform_key"),
            (
                self.dim_age_band.select(
                    "age_band_key", "age_band_label", F.col("sort_order").alias("age_band_sort"), "is_minor"
                ),
                "age_band_key",
            ),
            (self.dim_channel.select("channel_key", "campaign_id", "channel", "partner"), "channel_key"),
        ]


def build_gold(
    spark: SparkSession,
    bronze: DataFrame,
    countries: DataFrame,
    platforms: DataFrame,
    bands: DataFrame,
    campaigns: DataFrame,
    settings: Settings,
    silver: DataFrame | None = None,
) -> Gold:
    """Silver (unless given), the five dimensions and the fact of one build."""
    if silver is None:
        silver = build_silver(bronze, countries, settings.as_of)
    return Gold(
        silver=silver,
        fact=build_fact(silver, bands, campaigns, settings.salt),
        dim_country=build_dim_country(countries),
        dim_platform=build_dim_platform(platforms),
        dim_age_band=build_dim_age_band(bands),
        dim_channel=build_dim_channel(campaigns),
        dim_date=build_dim_date(spark, settings),
    )


def star_cells(gold: Gold, fact_cols: Sequence[str] = ("registration_date",), count_col: str = "n") -> DataFrame:
    """Fact rows counted per (``fact_cols``, dimension keys), joined to the dimensions.

    Counting before the joins means each dimension join sees one row per cell
    instead of one per player; the inner joins then drop cells whose key has
    no dimension row, as a join of the raw fact would. The result carries
    every dimension attribute and ``count_col``; re-aggregate with
    ``sum_cells`` to any coarser grain.
    """
    cells = gold.fact.groupBy(*fact_cols, *DIM_KEYS).agg(F.count(F.lit(1)).alias(count_col))
    return star_join(cells, gold.dims())


def daily_aggregate(gold: Gold, k: int) -> DataFrame:
    """The dashboard table: registrations per day and dimension attributes, cells under ``k`` hidden.

    Campaigns that share a channel fall into one cell; cells with no players
    are absent.
    """
    counted = sum_cells(star_cells(gold), AGGREGATE_DIMS, "n")
    return suppress_small_cells(counted, "n", k).select(
        *AGGREGATE_DIMS, "registration_count", "is_suppressed"
    )


def status_row(gold: Gold, settings: Settings) -> DataFrame:
    """The one-row run status that the dashboard reads."""
    return pipeline_status(gold.fact, gold.silver, settings.as_of)
