"""Jobs that build, check and publish a whole warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs.checks import source_snapshots
from rollcall.jobs.warehouse import inputs, silver
from rollcall.plans.daily import daily_run, stage_and_check
from rollcall.plans.publish import Warehouse
from rollcall.session import lasting_dir
from rollcall.settings import DEFAULT, Settings
from rollcall.sources.tables import LOOKUP_KEYS


def _lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = inputs(spark, tables_dir)
    return {name: getattr(t, name) for name in LOOKUP_KEYS}


def gated_publish(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stage every gold table, run every check on the staged versions, and publish them
    only if no error-level check fails. Returns one row per check.

    The published tables stay where they are between runs, so after a failed check
    readers still find the last ones that passed."""
    t = inputs(spark, tables_dir)
    warehouse = Warehouse(spark, lasting_dir(spark, "gold", tables_dir))
    return stage_and_check(
        spark,
        warehouse,
        t.raw_registrations,
        silver(spark, tables_dir, settings),
        _lookups(spark, tables_dir),
        source_snapshots(spark, tables_dir, settings),
        settings,
    )


def run_daily(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The whole daily job: extract from the source table, stream the new
    files into bronze (on top of the existing bronze table), grade freshness, merge silver,
    rebuild quarantine and gold, check and publish. Returns the publish gate's summary.

    The cursor, checkpoints and tables stay in one folder for each tables folder, so the next
    run, or a restart of a failed one, goes on from there."""
    t = inputs(spark, tables_dir)
    root = lasting_dir(spark, "daily", tables_dir)
    return daily_run(spark, t.accounts, _lookups(spark, tables_dir), root, settings, history=t.raw_registrations)
