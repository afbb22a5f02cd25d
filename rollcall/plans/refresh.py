"""Gold kept up to date day by day after silver merges, and lookups tried out before they go live."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.plans import checks, marts
from rollcall.plans.publish import SUMMARY_SCHEMA, Check, Warehouse, run_checks, stage_tables
from rollcall.plans.silver import kept_copies, silver_of
from rollcall.session import StateLog, literal_rows
from rollcall.settings import Settings
from rollcall.sources.storage import PartitionedTable


class DailyGold:
    """The fact and the dashboard table by sign-up day, of which a refresh rebuilds only the days that silver changed.

    ``built_at`` on the dashboard's rows is the run time of the refresh that
    built their day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.built_from = StateLog(spark, f"{self.root}/_silver_version")

    def _table(self, name: str, schema: T.StructType) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/{name}", "registration_date", schema)

    def refresh(self, silver: PartitionedTable, lookups: dict[str, DataFrame], settings: Settings) -> list[str]:
        """Rebuild the days whose silver files changed since the last refresh; returns them.

        The first refresh builds every day. Silver's manifests name the changed
        days, so no unchanged day is read. What silver was built from is stored
        last: a refresh that stops leaves whole tables, and the next one does the
        same days again. Changed lookups need a new root, since they can touch every day.
        """
        version = silver.version()
        days = silver.changed_since(self.built_from.read())
        gold = marts.build_gold(
            self.spark, None, lookups["country_codes"], lookups["platforms"], lookups["age_bands"], lookups["campaigns"], settings, silver.read(days)
        )
        self.fact = self._table("fact_registrations", gold.fact.schema)
        if days:
            self.fact.replace_partitions(gold.fact, days, None, True)
        cells = marts.daily_aggregate(replace(gold, fact=self.fact.read(days)), settings.min_cell_size)
        cells = cells.withColumn("built_at", F.lit(settings.as_of).cast("timestamp"))
        self.daily = self._table("daily_registrations", cells.schema)
        if days:
            self.daily.replace_partitions(cells, days)
            self.built_from.write(version)
        return days


# What a lookup can change about a player on the dashboard: the fact's key, and the dimension column that shows it.
_SHOWN = {"country_key": "country_name", "age_band_key": "age_band_label", "channel_key": "channel"}


def _build(warehouse: Warehouse, kept: DataFrame, lookups: dict[str, DataFrame], settings: Settings) -> tuple[marts.Gold, DataFrame]:
    """Silver, dimensions, fact and dashboard table from each player's earliest copy, each written once and read back."""
    silver = silver_of(kept, lookups["country_codes"], settings.as_of)
    plan = marts.build_gold(
        warehouse.spark, None, lookups["country_codes"], lookups["platforms"], lookups["age_bands"], lookups["campaigns"], settings, silver
    )
    tables = {name: getattr(plan, name) for name in ("silver", "dim_country", "dim_platform", "dim_age_band", "dim_channel", "dim_date")}
    staged = stage_tables(warehouse, tables).frames
    fact = marts.build_fact(staged["silver"], lookups["age_bands"], lookups["campaigns"], settings.salt)
    gold = marts.Gold(fact=stage_tables(warehouse, {"fact": fact}).frames["fact"], **staged)
    daily = stage_tables(warehouse, {"daily_registrations": marts.daily_aggregate(gold, settings.min_cell_size)}).frames
    return gold, daily["daily_registrations"]


def moved_players(old: marts.Gold, new: marts.Gold) -> DataFrame:
    """How many players show under another country, age band or channel in ``new``, by old and new place.

    Players are counted by their keys before the dimensions are joined, so these
    joins see one row for each way to move. Small counts aren't hidden. The
    players' keys are hexadecimal text, and meet as bytes, which are half as long.
    """
    sides = [g.fact.select(F.unhex("player_key").alias("player"), *[F.col(key).alias(f"{side}_{key}") for key in _SHOWN]) for side, g in (("old", old), ("new", new))]
    other_key = " or ".join(f"not (old_{key} <=> new_{key})" for key in _SHOWN)
    keys = [f"{side}_{key}" for key in _SHOWN for side in ("old", "new")]
    moves = sides[0].join(sides[1], "player").where(other_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    for side, gold in (("old", old), ("new", new)):
        dims = {"country_key": gold.dim_country, "age_band_key": gold.dim_age_band, "channel_key": gold.dim_channel}
        for key, shown in _SHOWN.items():
            moves = moves.join(dims[key].select(F.col(key).alias(f"{side}_{key}"), F.col(shown).alias(f"{side}_{shown}")), f"{side}_{key}", "left")
    places = [f"{side}_{shown}" for shown in _SHOWN.values() for side in ("old", "new")]
    differs = " or ".join(f"not (old_{shown} <=> new_{shown})" for shown in _SHOWN.values())
    return moves.where(differs).groupBy(*places).agg(F.sum("n").alias("players"))


def try_lookups(
    spark: SparkSession, bronze: DataFrame, lookups: dict[str, DataFrame], edited: dict[str, DataFrame], root: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Build the warehouse with ``lookups`` and, apart from it, with the ``edited`` ones in their place.

    Returns the players that would move on the dashboard (``moved_players``), and
    for each check of the trial's tables how many violations it found. Everything
    is written under ``root``; no published table changes. Which copy of a player
    counts doesn't depend on lookups, so both builds start from the same copies.
    """
    trial = {**lookups, **edited}
    kept = stage_tables(Warehouse(spark, f"{root}/copies"), {"kept": kept_copies(bronze)}).frames["kept"]
    old, _ = _build(Warehouse(spark, f"{root}/as_is"), kept, lookups, settings)
    new, daily = _build(Warehouse(spark, f"{root}/trial"), kept, trial, settings)
    found = run_checks(
        spark,
        [
            Check("seed_key_checks", "error", checks.seed_checks(trial)),
            Check("silver_quality_checks", "error", checks.silver_checks(new.silver, trial["platforms"], trial["country_codes"])),
            Check("fact_quality_checks", "error", checks.fact_checks(new)),
            Check("aggregate_grain_check", "error", checks.aggregate_grain(daily)),
            Check("dimension_key_checks", "error", checks.dimension_checks(new)),
        ],
    )
    summary = literal_rows(spark, [(name, severity, n, n > 0, False) for name, severity, n in found], SUMMARY_SCHEMA)
    summary.coalesce(1).write.parquet(f"{root}/trial/_checks")
    return moved_players(old, new), summary
