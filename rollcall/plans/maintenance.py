"""Upkeep of the tables between daily runs.

Each step changes only the partitions concerned and publishes them at once, so a
step that stops leaves the old table readable, and repeating it completes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.keys import salted_hash
from rollcall.functions.text import alias_map
from rollcall.operators.clean import valid_rows
from rollcall.plans.incremental import merge_upsert
from rollcall.plans.refresh import DailyGold
from rollcall.plans.silver import DEDUP_ORDER, REQUIRED, build_silver
from rollcall.session import StateLog
from rollcall.settings import Settings
from rollcall.sources.storage import PartitionedTable, by_count, is_empty, read_back, write_table


def fact_table(silver: PartitionedTable, root: str, fact: DataFrame) -> PartitionedTable:
    """The fact as a table partitioned by sign-up day like ``silver``; filled at first from ``fact``, which is made from silver's rows."""
    table = PartitionedTable(silver.spark, root, "registration_date", fact.schema)
    if table.version() is None:
        table.replace_partitions(fact, [], None, True)
    return table


def purge_players(silver: PartitionedTable, fact: PartitionedTable, players: DataFrame, salt: str) -> int:
    """Remove the players with the ids in ``players`` from the fact and from silver; returns how many silver lost.

    The fact knows players by their hashed key only. It goes first: if the purge
    stops in between, silver still has the players, and a repeat removes them.
    """
    players = players.select("player_id").where(F.col("player_id").isNotNull()).distinct()
    fact.delete(players.select(salted_hash("player_id", salt, silver.spark).alias("player_key")), "player_key")
    return silver.delete(players, "player_id")


def backfill_platforms(silver: PartitionedTable, bronze: DataFrame, aliases: Mapping[str, Sequence[str]]) -> int:
    """Apply new platform aliases to players whose platform is unknown; returns how many changed.

    The platform text comes from the very bronze copy that the silver row was made
    of, not from later copies of the player.
    """
    unknown = silver.read().where(F.col("platform_code") == F.lit("unknown"))
    players = unknown.select("player_id")
    copies = silver.among(bronze, players, "player_id", players.count()).select(
        F.col("player_id").alias("of_player"), F.col("created_at").alias("of_time"), F.col("_ingested_at").alias("of_load"), F.col("_source_file").alias("of_file"), "platform"
    )
    same = (
        (F.col("player_id") == F.col("of_player"))
        & (F.col("registered_at") == F.col("of_time"))
        & (F.col("_bronze_ingested_at") == F.col("of_load"))
        & F.col("_source_file").eqNullSafe(F.col("of_file"))
    )
    # Among copies that agree in all of these, silver kept the one with the first platform text, NULL before all.
    texts = unknown.join(copies, same).groupBy("player_id").agg(F.min(F.struct("platform")).alias("copy"))
    known = texts.select("player_id", alias_map("copy.platform", aliases).alias("new_code")).where("new_code != 'unknown'")
    path = f"{silver.root}/_staging/platforms-{silver.version().rsplit('/', 1)[-1]}"
    write_table(known, path)
    known = read_back(silver.spark, path, known)
    if is_empty(known):
        return 0
    changed = unknown.join(known, "player_id").withColumn("platform_code", F.col("new_code")).drop("new_code")
    merge_upsert(silver, changed.select(*silver.schema.fieldNames()), "player_id")
    return known.count()


def withdraw_files(bronze: PartitionedTable, silver: PartitionedTable, files: DataFrame, countries: DataFrame, as_of: datetime) -> None:
    """Take the rows of the ``files`` (``_source_file``) out of bronze, and repair silver for the players they touched.

    A player whose kept copy is withdrawn gets the next one, and goes without
    another; a player who was internal only by the withdrawn copy appears. Bronze
    changes last, since it tells whom to repair: a run that stops can be
    repeated, and repeating a finished one changes nothing.
    """
    files = files.select("_source_file").distinct()
    files = by_count(files, files.count())
    rows = bronze.read()
    copies = valid_rows(rows.select("player_id", *DEDUP_ORDER), REQUIRED).join(files.withColumn("withdrawn", F.lit(True)), "_source_file", "left")
    # The order of copies decides which file the kept one is from, so no other column is needed to find whom it's lost for.
    kept = F.min(F.struct(*DEDUP_ORDER, "withdrawn")).alias("kept")
    players = copies.groupBy("player_id").agg(kept, F.bool_or(F.col("withdrawn").isNull()).alias("has_other"))
    path = f"{silver.root}/_staging/withdrawn-{uuid.uuid4().hex}"
    write_table(players.where("kept.withdrawn").select("player_id", "has_other"), path)
    lost = silver.spark.read.schema("player_id string, has_other boolean").parquet(path)
    if not is_empty(lost):
        others = lost.where("has_other").select("player_id")
        rest = rows.join(files, "_source_file", "left_anti").join(by_count(others, others.count()), "player_id", "left_semi")
        merge_upsert(silver, build_silver(rest, countries, as_of), "player_id", outdated=lost)
    bronze.delete(files, "_source_file")


def erase_players(
    source: DataFrame,
    landing: PartitionedTable,
    bronze: PartitionedTable,
    silver: PartitionedTable,
    quarantine: PartitionedTable,
    gold: DailyGold,
    lookups: dict[str, DataFrame],
    settings: Settings,
) -> DataFrame:
    """Erase the players in bronze whom the ``source`` no longer has from every table; returns the erasure record.

    The record has each player's hashed key and the rows erased from bronze,
    silver and quarantine; it holds neither ids nor the salt. It is written
    before anything is erased, and bronze goes last: an erasure that stops is
    completed from its record by the next run, which leaves later deletions to
    the one after. Ids are compared exactly; rows without one stay. Readers no
    longer see the rows, but files of earlier table versions hold them until
    the storage's own retention removes those files.
    """
    spark = bronze.spark
    under_way = StateLog(spark, f"{bronze.root}/_erasure")
    path = under_way.read()
    if not path or path == "none":
        path = f"{bronze.root}/_erasures/{uuid.uuid4().hex}"
        gone = bronze.read().where("player_id is not null").groupBy("player_id").agg(F.count(F.lit(1)).alias("bronze_rows"))
        gone = gone.join(source.select("player_id").distinct(), "player_id", "left_anti")
        for name, table in (("silver_rows", silver), ("quarantine_rows", quarantine)):
            gone = gone.join(table.read().groupBy("player_id").agg(F.count(F.lit(1)).alias(name)), "player_id", "left")
        counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("bronze_rows", "silver_rows", "quarantine_rows")]
        write_table(gone.select(salted_hash("player_id", settings.salt, spark).alias("player_key"), *counts), path)
        under_way.write(path)
    record = spark.read.schema("player_key string, bronze_rows long, silver_rows long, quarantine_rows long").parquet(path)
    ids = bronze.read().where("player_id is not null").select("player_id").distinct()
    ids = ids.withColumn("player_key", salted_hash("player_id", settings.salt, spark)).join(record, "player_key", "left_semi").select("player_id").persist()
    try:
        silver.delete(ids, "player_id")
        gold.refresh(silver, lookups, settings)
        for table in (quarantine, landing, bronze):
            table.delete(ids, "player_id")
    finally:
        ids.unpersist()
    under_way.write("none")
    return record
