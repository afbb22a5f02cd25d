"""Jobs that look after tables between daily runs, and look back at how they came about."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import PLATFORM_ALIASES
from rollcall.jobs.ingest import merged_silver, silver_runs
from rollcall.jobs.warehouse import inputs
from rollcall.plans import history
from rollcall.plans.fact import build_fact
from rollcall.plans.incremental import incremental_silver_run, merge_upsert, silver_table
from rollcall.plans.maintenance import backfill_platforms, fact_table, purge_players
from rollcall.plans.refresh import DailyGold
from rollcall.plans.silver import build_silver, bronze_until
from rollcall.session import literal_rows, new_work_dir
from rollcall.settings import DEFAULT, UTC, Settings
from rollcall.sources.storage import PartitionedTable
from rollcall.sources.tables import LOOKUP_KEYS

# Spellings that were added to the alias list after players had been loaded.
NEW_ALIASES = {"pc": ("steam deck",), "xbox": ("xbox one",)}
# The daily upserts whose effect on the table's files is followed.
FIRST_UPSERT = datetime(2024, 6, 24, 8, 0, 0, tzinfo=UTC)
UPSERTS = 7


def purge_internal_players(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Remove players from silver and the fact whom the source flagged as internal after they were loaded.

    The incremental merge never does that. A player goes as soon as one account
    with exactly that id is internal. Returns silver afterwards.
    """
    t = inputs(spark, tables_dir)
    silver = merged_silver(spark, tables_dir, settings)
    fact = fact_table(silver, f"{silver.root}/fact", build_fact(silver.read(), t.age_bands, t.campaigns, settings.salt))
    purge_players(silver, fact, t.accounts.where("is_internal"), settings.salt)
    return silver.read()


def platform_alias_backfill(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Apply newly added platform aliases to players already in silver, which the incremental merge leaves as they are."""
    silver = merged_silver(spark, tables_dir, settings)
    aliases = {code: (*spellings, *NEW_ALIASES.get(code, ())) for code, spellings in PLATFORM_ALIASES.items()}
    backfill_platforms(silver, inputs(spark, tables_dir).raw_registrations, aliases)
    return silver.read()


def _daily_upserts(spark: SparkSession, tables_dir: str, settings: Settings) -> tuple[PartitionedTable, list[tuple]]:
    """Silver after a full load and a week of daily upserts, and its partitions after each of them."""
    t = inputs(spark, tables_dir)
    table = silver_table(spark, new_work_dir(spark, "silver_upserts"))
    midnight = FIRST_UPSERT.replace(hour=0)
    merge_upsert(table, build_silver(t.raw_registrations.where(F.col("_ingested_at") < F.lit(midnight)), t.country_codes, midnight), "player_id")
    seen = []
    for day in range(UPSERTS):
        upserted_at = FIRST_UPSERT + timedelta(days=day)
        incremental_silver_run(bronze_until(t.raw_registrations, upserted_at), t.country_codes, table, upserted_at, settings.lookback_days)
        seen += [(upserted_at.isoformat(), entry.part, entry.rows, entry.files, entry.bytes) for entry in table.manifest()]
    return table, seen


def upsert_partition_health(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rows, files and bytes per silver partition after each daily upsert, to decide when to compact.

    The numbers come from each version's manifest, so they count the files that
    readers of that version open.
    """
    _, seen = _daily_upserts(spark, tables_dir, settings)
    return literal_rows(spark, seen, "upserted_at timestamp, registration_date date, rows bigint, files bigint, bytes bigint")


def compact_silver_partitions(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Merge the small files that daily upserts leave in silver's date partitions, without changing a row.

    Returns each partition's rows, and the files its readers open before and after.
    """
    table, _ = _daily_upserts(spark, tables_dir, settings)
    before = {entry.part: entry.files for entry in table.manifest()}
    table.compact()
    after = [(entry.part, entry.rows, before[entry.part], entry.files) for entry in table.manifest()]
    return literal_rows(spark, after, "registration_date date, rows bigint, files_before bigint, files_after bigint")


def gold_incremental_refresh(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Bring the fact and the dashboard table up to date after a silver merge by rebuilding only the days that changed.

    Returns the dashboard table, with the time at which each day was built.
    """
    t = inputs(spark, tables_dir)
    gold = DailyGold(spark, new_work_dir(spark, "daily_gold"))
    for silver, run_time in silver_runs(spark, tables_dir, settings):
        gold.refresh(silver, {name: getattr(t, name) for name in LOOKUP_KEYS}, settings.at(run_time))
    return gold.daily.read()


def player_change_history(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each player's platform, country, consent and internal flag over time, from all bronze copies and the source."""
    t = inputs(spark, tables_dir)
    return history.player_history(t.raw_registrations, t.accounts, t.country_codes, settings.as_of)


def reconciliation_replay(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The source reconciliation at every past load, to see how often and by how much it would have blocked publishing."""
    t = inputs(spark, tables_dir)
    return history.replay_reconciliation(t.raw_registrations, t.raw_daily_counts, settings.reconcile_days, settings.reconcile_tolerance)
