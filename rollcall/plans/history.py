"""What bronze remembers and silver forgets: players' earlier states, and the warehouse as it stood at past loads."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import alias_map
from rollcall.operators.joins import resolve_code
from rollcall.operators.quality import outside_tolerance
from rollcall.plans.silver import BRONZE_COLUMNS, DEDUP_ORDER, REQUIRED
from rollcall.operators.clean import valid_rows

STATE = ["platform_code", "country_code", "consent_analytics", "is_internal"]
_STATE_SOURCE = ["platform", "country_code", "consent_analytics", "is_internal"]


def player_history(bronze: DataFrame, accounts: DataFrame, countries: DataFrame, as_of: datetime) -> DataFrame:
    """Each player's platform, country, consent and internal flag over time, with validity periods.

    Every bronze copy of a player says how things stood when it was loaded, and
    an account that is alone with its id how they stand at ``as_of``. Copies in a
    row with equal standardised states make one period; NULL is a value of its
    own. ``valid_to`` is the start of the player's next period, NULL for the last.

    One id may hold many rows: they are reduced to one copy for each load before
    anything is ordered, so a player never has more rows than there were loads.
    """
    copies = bronze.select("player_id", "_ingested_at", F.struct("_source_file", "created_at", *_STATE_SOURCE).alias("copy"))
    now = F.struct(F.lit(None).cast("string").alias("_source_file"), "created_at", *_STATE_SOURCE)
    alone = accounts.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(F.count(F.lit(1)).alias("n"), F.max(now).alias("copy"))
    current = alone.where("n = 1").select("player_id", F.lit(as_of).cast("timestamp").alias("_ingested_at"), "copy")
    # Of the copies of one load, the largest file's counts, then the latest sign-up time.
    per_load = copies.where(F.col("player_id").isNotNull()).unionByName(current).groupBy("player_id", "_ingested_at").agg(F.max("copy").alias("copy"))
    standard = resolve_code(per_load.select("player_id", "_ingested_at", *[F.col(f"copy.{c}") for c in _STATE_SOURCE]), "country_code", countries)
    states = standard.select("player_id", F.col("_ingested_at").alias("valid_from"), F.struct(alias_map("platform").alias("platform_code"), *STATE[1:]).alias("state"))
    in_time = Window.partitionBy("player_id").orderBy("valid_from")
    changes = states.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    periods = changes.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return periods.select("player_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *[F.col(f"state.{c}") for c in STATE])


def player_moves(bronze: DataFrame) -> DataFrame:
    """When silver's players per sign-up day changed: ``loaded_at``, ``registration_date`` and ``change``.

    Silver keeps a player's earliest copy. A load changes that only if it brings
    an earlier one, so each player is counted at the first load and moves, or
    leaves as an internal account, at later ones. Sums of ``change`` up to a time
    are the counts of a silver built from the bronze of that time.
    """
    order = [*DEDUP_ORDER, *[c for c in BRONZE_COLUMNS if c not in ("player_id", *DEDUP_ORDER)]]
    copies = valid_rows(bronze, REQUIRED).select("player_id", F.col("_ingested_at").alias("loaded_at"), F.struct(*order).alias("copy"))
    per_load = copies.groupBy("player_id", "loaded_at").agg(F.min("copy").alias("copy"))  # at most one row for each load
    so_far = Window.partitionBy("player_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    day = F.when(~F.coalesce(F.col("kept.is_internal"), F.lit(False)), F.to_date("kept.created_at"))
    days = per_load.select("player_id", "loaded_at", F.min("copy").over(so_far).alias("kept")).select("player_id", "loaded_at", day.alias("day"))
    before = F.lag("day").over(Window.partitionBy("player_id").orderBy("loaded_at"))
    moved = days.withColumn("before", before).where(~F.col("day").eqNullSafe(F.col("before")))
    steps = F.array(F.struct(F.col("day").alias("registration_date"), F.lit(1).alias("change")), F.struct(F.col("before").alias("registration_date"), F.lit(-1).alias("change")))
    each = moved.select("loaded_at", F.inline(steps)).where(F.col("registration_date").isNotNull())
    return each.groupBy("loaded_at", "registration_date").agg(F.sum("change").alias("change"))


def replay_reconciliation(bronze: DataFrame, counts: DataFrame, days: int, tolerance: Decimal) -> DataFrame:
    """The source reconciliation as it would have come out at every past load of the source's counts.

    For each load and each of the ``days`` days before it that a counts file
    loaded by then holds: the source's count, from the newest such file, the
    players of a silver built from the bronze of that time, and whether they
    differ by more than one player and the tolerance.

    Bronze is read once, whatever the number of loads: only its changes per load
    and day are added up.
    """
    loads = counts.select(F.col("_ingested_at").alias("loaded_at")).distinct()
    today = F.to_date("loaded_at")
    checked = loads.select("loaded_at", F.explode(F.sequence(F.date_sub(today, days), F.date_sub(today, 1))).alias("registration_date"))
    # A file may hold a day in several parts.
    files = counts.groupBy("registration_date", "_ingested_at", "_source_file").agg(F.sum("registration_count").alias("registration_count"))
    known = checked.join(files, "registration_date").where(F.col("_ingested_at") <= F.col("loaded_at"))
    source = known.groupBy("loaded_at", "registration_date").agg(F.max(F.struct("_ingested_at", "_source_file", "registration_count")).alias("newest"))
    moves = player_moves(bronze).withColumnRenamed("loaded_at", "moved_at")
    counted = source.join(moves, "registration_date", "left").groupBy("loaded_at", "registration_date").agg(
        F.first("newest.registration_count").cast("long").alias("source_count"),
        F.coalesce(F.sum(F.when(F.col("moved_at") <= F.col("loaded_at"), F.col("change"))), F.lit(0)).cast("long").alias("warehouse_count"),
    )
    return counted.withColumn("failed", outside_tolerance("source_count", "warehouse_count", tolerance))
