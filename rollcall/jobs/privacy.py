"""Privacy jobs: disclosure audits of the dashboard table, secondary suppression,
quasi-identifier risk and salt rotation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.keys import salted_hash
from rollcall.jobs.warehouse import gold, inputs, silver
from rollcall.operators.aggregates import sum_cells
from rollcall.operators.privacy import complementary_suppression as suppress_more
from rollcall.operators.privacy import coarsen_small_cells, group_size_profile, single_hidden_cells
from rollcall.plans import marts
from rollcall.plans.silver import bronze_until
from rollcall.session import new_work_dir
from rollcall.settings import DEFAULT, UTC, Settings

CELL_KEY = ["country_name", "platform_name", "age_band_label", "channel"]
# Salt that replaces the current one in a rotation.
NEXT_SALT = "demo-salt-2"
# The earlier build that restated cells are compared with.
EARLIER_BUILD_AT = datetime(2024, 6, 1, 0, 0, 0, tzinfo=UTC)


def true_cells(g: marts.Gold, k: int) -> DataFrame:
    """Dashboard cells with their true count ``n`` and primary suppression."""
    cells = sum_cells(marts.star_cells(g), marts.AGGREGATE_DIMS, "n")
    return cells.withColumn("is_suppressed", F.col("n") < k)


def suppression_disclosure_audit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Days with exactly one hidden dashboard cell, which the published day total would reveal."""
    cells = true_cells(gold(spark, tables_dir, settings), settings.min_cell_size)
    return single_hidden_cells(cells, ["registration_date"], ["registration_date", *CELL_KEY])


# What the coarsened dashboard groups by, from the finest cells to whole days.
CELL_LEVELS = [
    ["registration_date", "region", "country_name", "platform_family", "platform_name", "age_band_label", "channel"],
    ["registration_date", "region", "country_name", "platform_family", "platform_name", "age_band_label"],
    ["registration_date", "region", "country_name", "platform_family", "platform_name"],
    ["registration_date", "region", "platform_family"],
    ["registration_date"],
]


def coarsened_daily_registrations(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Dashboard table that merges small cells into coarser ones instead of hiding them.

    Nearly every player is counted, and no count is below the minimum cell size: a
    day lacks at most the few players who are left when all else is merged.
    """
    cells = marts.star_cells(gold(spark, tables_dir, settings))
    return coarsen_small_cells(cells, CELL_LEVELS, settings.min_cell_size).select(
        "registration_date", "level", *CELL_LEVELS[0][1:], "registration_count", "is_suppressed"
    )


def complementary_suppression(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The dashboard table with secondary suppression, so no hidden cell can be recovered
    from a day total or a day-and-region total."""
    cells = true_cells(gold(spark, tables_dir, settings), settings.min_cell_size)
    cells = cells.select("registration_date", *CELL_KEY, "region", "n", "is_suppressed").withColumn(
        "primary", F.col("is_suppressed")
    )
    final = suppress_more(
        cells,
        groups=[["registration_date"], ["registration_date", "region"]],
        key=["registration_date", *CELL_KEY],
        work_dir=new_work_dir(spark, "suppression"),
    )
    return final.select(
        "registration_date",
        *CELL_KEY,
        "region",
        F.when(~F.col("is_suppressed"), F.col("n")).cast("bigint").alias("registration_count"),
        "primary",
        "is_suppressed",
    )


def quasi_identifier_risk(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Fact players in (date, country, platform, age band, channel) groups smaller than the
    minimum cell size, by group size."""
    fact = gold(spark, tables_dir, settings).fact
    group = ["registration_date", "country_key", "platform_key", "age_band_key", "channel_key"]
    return group_size_profile(fact, group, settings.min_cell_size - 1)


def salt_rotation_mapping(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each player's key under the current salt mapped to the key under the next salt.

    No raw id leaves the job, and logged plans hold neither salt.
    """
    s = silver(spark, tables_dir, settings)
    return s.select(
        salted_hash("player_id", settings.salt, spark).alias("old_key"),
        salted_hash("player_id", NEXT_SALT, spark).alias("new_key"),
    )


def aggregate_restatements(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Dashboard cells whose count or suppression changed between an earlier build (bronze as
    it stood on 2024-06-01) and the current build, as late rows restate past days."""
    t = inputs(spark, tables_dir)
    earlier = settings.at(EARLIER_BUILD_AT)
    lookups = (t.country_codes, t.platforms, t.age_bands, t.campaigns)
    old = marts.daily_aggregate(
        marts.build_gold(spark, bronze_until(t.raw_registrations, EARLIER_BUILD_AT), *lookups, earlier),
        settings.min_cell_size,
    )
    new = marts.daily_aggregate(marts.build_gold(spark, t.raw_registrations, *lookups, settings), settings.min_cell_size)
    key = marts.AGGREGATE_KEY
    o = old.select(
        *[F.col(k).alias(f"_o_{k}") for k in key],
        F.col("registration_count").alias("old_count"),
        F.col("is_suppressed").alias("old_suppressed"),
        F.lit(True).alias("_o"),
    )
    n = new.select(
        *key,
        F.col("registration_count").alias("new_count"),
        F.col("is_suppressed").alias("new_suppressed"),
        F.lit(True).alias("_n"),
    )
    cond = [F.col(f"_o_{k}").eqNullSafe(F.col(k)) for k in key]
    joined = o.join(n, cond, "full_outer").select(
        *[F.when(F.col("_n").isNull(), F.col(f"_o_{k}")).otherwise(F.col(k)).alias(k) for k in key],
        "old_count",
        "new_count",
        "old_suppressed",
        "new_suppressed",
        "_o",
        "_n",
    )
    changed = (
        F.col("_o").isNull()
        | F.col("_n").isNull()
        | ~F.col("old_count").eqNullSafe(F.col("new_count"))
        | ~F.col("old_suppressed").eqNullSafe(F.col("new_suppressed"))
    )
    return joined.where(changed).drop("_o", "_n")


def suppression_rate_by_day(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per day: dashboard cells and players, how many are hidden, and the hidden share of players."""
    cells = true_cells(gold(spark, tables_dir, settings), settings.min_cell_size)
    hidden = F.col("is_suppressed")
    daily = cells.groupBy("registration_date").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(hidden).cast("bigint").alias("hidden_cells"),
        F.sum("n").cast("bigint").alias("players"),
        F.sum(F.when(hidden, F.col("n")).otherwise(0)).cast("bigint").alias("hidden_players"),
    )
    return daily.withColumn("hidden_share", (F.col("hidden_players") / F.col("players")).cast("double"))
