"""Runs that fail half way, restart, or meet new columns lose nothing."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from rollcall.jobs import ingest, warehouse
from rollcall.plans import marts
from rollcall.session import StateLog
from rollcall.settings import UTC, Settings
from rollcall.sources.storage import VersionedTable
from rollcall.sources.tables import ACCOUNT_SCHEMA, BRONZE_SCHEMA, Inputs

DAY = datetime(2024, 3, 2, 5, tzinfo=UTC)


def _accounts(spark, *players: tuple[str, datetime]):
    rows = [(p, at, "pc", "US", "billing", 1990, None, "1.0", False, True, None) for p, at in players]
    return spark.createDataFrame(rows, ACCOUNT_SCHEMA)


def test_failed_write_leaves_the_last_value(spark, scratch_dir):
    log = StateLog(spark, f"{scratch_dir}/log")
    assert log.read() is None
    log.write("one")
    log.write("two")
    # What a write leaves behind that was stopped before it was complete.
    os.makedirs(f"{scratch_dir}/log/entry=3/_temporary/0")
    assert log.read() == "two"
    log.write("three")
    assert log.read() == "three"


def test_failed_publish_leaves_the_table_readable(spark, scratch_dir, monkeypatch):
    table = VersionedTable(spark, f"{scratch_dir}/t")
    table.replace(spark.range(3))

    def fail(*_):
        raise OSError("storage is full")

    monkeypatch.setattr(StateLog, "write", fail)
    with pytest.raises(OSError):
        table.replace(spark.range(5))
    assert table.read().count() == 3


def test_new_source_column_reaches_landing_and_bronze(spark, scratch_dir):
    from pyspark.sql import functions as F

    accounts = _accounts(spark, ("p1", DAY)).withColumn("device", F.lit("tablet"))
    accounts.write.parquet(f"{scratch_dir}/accounts.parquet")
    assert [r["device"] for r in ingest.extract_registrations(spark, scratch_dir).collect()] == ["tablet"]
    assert [r["device"] for r in ingest.bronze_file_ingest(spark, scratch_dir).collect()] == ["tablet"]


def test_event_log_never_holds_the_salt(scratch_dir):
    code = f"""
from pyspark.sql import SparkSession
from rollcall.functions.keys import salted_hash
s = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
     .config("spark.eventLog.compress", "false").config("spark.eventLog.dir", "file://{scratch_dir}").getOrCreate())
s.range(3).select(salted_hash("id", "made-up-secret", s).alias("k")).write.parquet("{scratch_dir}/out")
s.stop()
"""
    root = str(Path(__file__).resolve().parents[1])
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120, cwd=root, capture_output=True)
    logs = [p for p in Path(scratch_dir).rglob("*") if p.is_file() and "out" not in p.parts]
    assert any(b"SparkListenerSQLExecutionStart" in p.read_bytes() for p in logs)
    assert not any(b"made-up-secret" in p.read_bytes() for p in logs)


def test_small_warehouse_worked_out_by_hand(spark, small_dir):
    """Twelve players on one day and one on the next: one cell is shown, one hidden."""
    loaded = datetime(2024, 3, 3, 5, tzinfo=UTC)
    row = lambda player, at, platform="PC ", internal=False: (
        player, at, platform, " usa", "billing", 2000, None, "1.0", internal, True, None, loaded, "/landing/a", loaded.date()
    )
    rows = [row(f"p{i}", DAY) for i in range(12)] + [row("p1", DAY, "ps5"), row("late", DAY + timedelta(days=1)), row("staff", DAY, internal=True), row(None, DAY)]
    bronze = spark.createDataFrame(rows[:12] + rows[13:], BRONZE_SCHEMA)
    t = Inputs(spark, small_dir)
    gold = marts.build_gold(spark, bronze, t.country_codes, t.platforms, t.age_bands, t.campaigns, Settings(as_of=loaded))
    assert gold.fact.count() == 13
    cells = {(str(r["registration_date"]), r["registration_count"], r["is_suppressed"]) for r in marts.daily_aggregate(gold, 10).collect()}
    assert cells == {("2024-03-02", 12, False), ("2024-03-03", None, True)}


def test_a_table_is_replaced_in_place(spark, small_dir):
    """The second run's rows, and only they, are what readers find."""
    for salt in ("one", "two"):
        fact = warehouse.build_fact_registrations(spark, small_dir, Settings(salt=salt))
    found = warehouse.table(spark, small_dir, "fact_registrations").read()
    assert found.count() == fact.count() > 0
    assert found.exceptAll(fact.select(*found.columns)).isEmpty()
