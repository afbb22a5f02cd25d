"""Rows that leave bronze stay away: withdrawn files, erased players, and files of mixed column types that are loaded once."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rollcall.plans.bronze import Bronze
from rollcall.plans.silver import build_silver
from rollcall.sources.storage import PartitionedTable
from rollcall.sources.tables import BRONZE_SCHEMA, LOOKUP_SCHEMAS
from tests.made_up import LOOKUPS, account, at, copy

GOOD, BAD = at(6, 20, 5), at(6, 10, 5)
ROWS = [
    copy(account("only bad", at(6, 1)), BAD),
    copy(account("next copy", at(6, 1), "ios"), BAD), copy(account("next copy", at(6, 2)), GOOD),
    copy(account("appears", at(6, 3), internal=True), BAD), copy(account("appears", at(6, 3)), GOOD),
    copy(account("vanishes", at(6, 3)), BAD), copy(account("vanishes", at(6, 3), internal=True), GOOD),
    copy(account("later bad", at(6, 4)), at(6, 5, 5)), copy(account("later bad", at(6, 4), "ios"), BAD),
    copy(account("untouched", at(6, 4)), GOOD), copy(account("untouched", at(6, 4)), GOOD),
    copy(account(None, at(6, 4)), BAD), copy(account(None, at(6, 4)), GOOD), copy(account("no time 7", None), GOOD), copy(account("", at(6, 6)), GOOD),
]


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def lookups(spark):
    return {name: spark.createDataFrame(rows, LOOKUP_SCHEMAS[name]) for name, rows in LOOKUPS.items()}


def _fail_once(monkeypatch, ending):
    """Make the next publish of the table whose folder ends in ``ending`` fail."""
    publish, left = PartitionedTable.replace_partitions, [1]

    def replace(table, *args):
        if table.root.endswith(ending) and left:
            left.pop()
            raise OSError("storage is full")
        return publish(table, *args)

    monkeypatch.setattr(PartitionedTable, "replace_partitions", replace)


def _watch(monkeypatch):
    """Record which tables are written, by folder, and whether their rows were left where they lay."""
    publish, seen = PartitionedTable.replace_partitions, []

    def replace(table, *args):
        seen.append((table.root.rsplit("/", 1)[-1], args[3:] == (True,)))
        return publish(table, *args)

    monkeypatch.setattr(PartitionedTable, "replace_partitions", replace)
    return seen


def _older_file(folder, day, name, **columns):
    os.makedirs(f"{folder}/ingest_date={day}", exist_ok=True)
    pq.write_table(pa.table(columns), f"{folder}/ingest_date={day}/{name}.parquet")


def test_files_of_mixed_types_are_loaded_once_without_losing_a_value(spark, scratch_dir):
    folder, times = f"{scratch_dir}/landing", pa.array([1717405200123456789, None, -1], pa.timestamp("ns", "UTC"))
    _older_file(folder, "2024-06-03", "a b", player_id=[" x ", None, "y"], created_at=times, birth_year=pa.array([1990, 0, 9999]), campaign_id=pa.nulls(3, pa.int32()))
    _older_file(folder, "2024-06-03", "c", player_id=["z"] * 2, birth_year=pa.array([1985.0, None]), created_at=pa.nulls(2, pa.int32()), campaign_id=["c1", ""])
    bronze = Bronze(spark, f"{scratch_dir}/bronze")
    assert [bronze.load(folder, at(7, 1)), bronze.load(folder, at(7, 2))] == [2, 0]
    found = bronze.table.read()
    assert found.schema.simpleString() == BRONZE_SCHEMA.simpleString()
    assert sorted(map(str, (tuple(r) for r in found.select("player_id", F.unix_micros("created_at"), "birth_year", "campaign_id", "referral_code", "ingest_date").collect()))) == sorted(
        map(str, [(p, t, b, c, None, date(2024, 6, 3)) for p, t, b, c in [(" x ", 1717405200123456, 1990, None), (None, None, 0, None), ("y", -1, 9999, None), ("z", None, 1985, "c1"), ("z", None, None, "")]])
    )
    assert {r[0].rsplit("/", 1)[-1] for r in found.select("_source_file").collect()} == {"a%20b.parquet", "c.parquet"}

    _older_file(folder, "2024-06-04", "good", player_id=["new"])
    _older_file(folder, "2024-06-04", "half", player_id=["half"], birth_year=[1990.5])  # a year that no whole number holds
    version = bronze.table.version()
    with pytest.raises(Exception, match="birth_year is int in bronze and can't hold 1990.5"):
        bronze.load(folder, at(7, 3))
    assert bronze.table.version() == version
    os.rename(f"{folder}/ingest_date=2024-06-04/half.parquet", f"{scratch_dir}/half.parquet")
    bronze.table.delete(found.where("player_id = 'z'").select("_source_file"), "_source_file")  # these rows stay away
    assert bronze.load(folder, at(7, 3) + timedelta(hours=1)) == 1
    assert sorted(str(r[0]) for r in bronze.table.read().select("player_id").collect()) == [" x ", "None", "new", "y"]
