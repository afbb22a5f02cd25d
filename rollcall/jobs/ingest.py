"""Jobs that move data in: extract to landing, stream to bronze, incremental silver.

Extract and bronze jobs keep their watermark, checkpoints and tables in one folder
for each tables folder, under the session's shared root.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.jobs.warehouse import inputs, silver
from rollcall.plans.feed import COUNTS, REGISTRATIONS, Feed
from rollcall.plans.incremental import incremental_silver_run, silver_table
from rollcall.plans.silver import SILVER_COLUMNS
from rollcall.session import lasting_dir, new_work_dir
from rollcall.settings import DEFAULT, UTC, Settings
from rollcall.sources.storage import PartitionedTable
from rollcall.sources.tables import ACCOUNT_SCHEMA, table_path

# The two runs of the incremental scenario: the first loads bronze ingested
# before the cutoff at its own run time, the second runs at as_of.
FIRST_RUN_CUTOFF = datetime(2024, 6, 1, 0, 0, 0, tzinfo=UTC)
FIRST_RUN_AS_OF = datetime(2024, 6, 1, 6, 0, 0, tzinfo=UTC)
# When the last regular extract ran that the bronze table holds.
LAST_EXTRACT = datetime(2024, 6, 30, 5, 0, 0, tzinfo=UTC)


def extract_registrations(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One watermarked extract run from the source table into dated landing files.

    The watermark lasts, so the next run time goes on from this one; without one
    the window starts at the configured start. The rows that the run landed are
    returned, read back from the landing batch; repeating it lands nothing more.
    """
    accounts = inputs(spark, tables_dir).accounts
    batch = Feed(spark, lasting_dir(spark, "extract", tables_dir)).extract(accounts, settings)
    return accounts.limit(0) if batch is None else spark.read.schema(accounts.schema).parquet(batch)


def as_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``, whether it is one file or a folder of files.

    A file stream lists the files its path matches, so a table stored as a
    single file can be followed as a landing location this way.
    """
    return f"{path[:-1]}[{path[-1]}]"


def bronze_file_ingest(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stream the source table's files into an append-only bronze table with lineage.

    The source's own daily counts go to a table of their own, with a checkpoint
    of their own. Both tables last: a rerun finds no new files and adds nothing.
    """
    accounts = inputs(spark, tables_dir).accounts
    feed = Feed(spark, lasting_dir(spark, "bronze", tables_dir))
    feed.land_counts(accounts, settings)
    feed.load(REGISTRATIONS, ACCOUNT_SCHEMA, landing=as_file_glob(table_path(tables_dir, "accounts")))
    feed.load(COUNTS)
    return feed.bronze(REGISTRATIONS, ACCOUNT_SCHEMA)


def extract_and_load(feed: Feed, accounts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One extract from ``accounts``, loaded into bronze at once; returns bronze.

    Every column that the source has is carried, also ones it gained since the
    last run; rows from before then have NULL there.
    """
    feed.extract(accounts, settings)
    feed.load(REGISTRATIONS, ACCOUNT_SCHEMA, load_time=settings.as_of)
    feed.load(COUNTS, load_time=settings.as_of)
    return feed.bronze(REGISTRATIONS, ACCOUNT_SCHEMA).select(*accounts.columns, "_ingested_at", "_source_file")


def source_counts_load(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Land the source's own daily counts and append them to the bronze counts table, which reconciliation reads.

    The table so far stays as it is, older counts for the same dates included.
    Loading again, or repeating the run, adds nothing.
    """
    t = inputs(spark, tables_dir)
    feed = Feed(spark, lasting_dir(spark, "source_counts", tables_dir))
    feed.land_counts(t.accounts, settings)
    feed.load(COUNTS, load_time=settings.as_of)
    history = t.raw_daily_counts
    return feed.bronze(COUNTS, history=history).select(*history.columns)


def backfill_missed_accounts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Land and load the accounts that the regular extract missed and will never read again, such as late commits.

    Returns the rows that the run landed, with the source's columns. The
    extract's watermark stays where it is, and the next silver merge picks the
    rows up.
    """
    t = inputs(spark, tables_dir)
    feed = Feed(spark, lasting_dir(spark, "backfill", tables_dir))
    if feed.watermark.read() is None:
        feed.watermark.write(LAST_EXTRACT)
    batch = feed.land_missed(t.accounts, feed.bronze(REGISTRATIONS, ACCOUNT_SCHEMA, t.raw_registrations), settings)
    feed.load(REGISTRATIONS, ACCOUNT_SCHEMA, load_time=settings.as_of)
    return t.accounts.limit(0) if batch is None else spark.read.schema(t.accounts.schema).parquet(batch)


def silver_runs(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> Iterator[tuple[PartitionedTable, datetime]]:
    """A silver table after each of two runs, with their times: a full load of bronze ingested before the
    cutoff, then an incremental run at as_of that re-reads the three-day lookback slice and upserts it."""
    t = inputs(spark, tables_dir)
    table = silver_table(spark, new_work_dir(spark, "silver_incremental"))
    bronze = t.raw_registrations
    first = bronze.where(F.col("_ingested_at") < F.lit(FIRST_RUN_CUTOFF))
    for rows, run_time in ((first, FIRST_RUN_AS_OF), (bronze, settings.as_of)):
        incremental_silver_run(rows, t.country_codes, table, run_time, settings.lookback_days)
        yield table, run_time


def merged_silver(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> PartitionedTable:
    """The silver table after both of these runs."""
    return list(silver_runs(spark, tables_dir, settings))[-1][0]


def silver_incremental_merge(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Silver after a full load and an incremental run that upserts what recent bronze changed."""
    return merged_silver(spark, tables_dir, settings).read()


def incremental_vs_full_diff(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Players whose incrementally merged silver row differs from a full rebuild (``_loaded_at``
    aside), or who are on one side only."""
    compared = [c for c in SILVER_COLUMNS if c not in ("player_id", "_loaded_at")]
    full = silver(spark, tables_dir, settings).select("player_id", F.struct(*compared).alias("f"))
    incr = silver_incremental_merge(spark, tables_dir, settings).select("player_id", F.struct(*compared).alias("i"))
    joined = full.join(incr, "player_id", "full_outer")
    same = None
    for c in compared:
        eq = F.col(f"f.{c}").eqNullSafe(F.col(f"i.{c}"))
        same = eq if same is None else same & eq
    side = (
        F.when(F.col("i").isNull(), "full_only")
        .when(F.col("f").isNull(), "incremental_only")
        .when(~same, "different")
    )
    return joined.select(
        "player_id",
        side.alias("side"),
        F.col("f.registered_at").alias("registered_at_full"),
        F.col("i.registered_at").alias("registered_at_incr"),
    ).where(F.col("side").isNotNull())
