"""Stream-maintained tables equal their batch definitions, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from rollcall.plans.silver import build_silver, kept_copies
from rollcall.settings import UTC
from rollcall.sources.storage import VersionedTable
from rollcall.sources.tables import BRONZE_SCHEMA, read_table
from rollcall.streaming import tables as st
from tests.oracle import normalized

BRONZE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE_SCHEMA.fields)


def _row(pid, created, loaded, platform="pc", internal=False, src="f", country="US"):
    return (pid, created, platform, country, "billing", 1990, None, "1.0", internal, True, None, loaded, src, loaded.date())


def t(day, hour=12):
    return dt.datetime(2024, 4, day, hour, tzinfo=UTC)


def _files(spark, landing, only=None):
    batches = [
        [_row("a", t(1), t(2, 5), src="b1"), _row("b", t(1), t(2, 5), src="b1"), _row(None, t(1), t(2, 5), src="b1")],
        # b's later copy differs but orders later: b stays on day 1 as pc.
        [_row("b", t(3), t(4, 5), "xbox", src="b2"), _row("c", t(3), t(4, 5), src="b2"), _row("d", None, t(4, 5), src="b2")],
        # A backfill: an earlier copy of c (now ios) and an earlier, internal copy of a.
        [_row("c", t(2), t(5, 5), "ios", src="b3"), _row("a", dt.datetime(2024, 3, 30, 9, tzinfo=UTC), t(5, 5), internal=True, src="b3")],
        # Repeated rows of one file and a later non-internal copy of a.
        [_row("e", t(6), t(7, 5), src="b4"), _row("e", t(6), t(7, 5), src="b4"), _row("a", t(6), t(7, 5), src="b4")],
    ]
    for i, rows in enumerate(batches):
        if only is not None and i not in only:
            continue
        spark.createDataFrame(rows, BRONZE_DDL).coalesce(1).write.parquet(f"{landing}/ingest_date=2024-04-0{i + 1}")
        # Distinct modification times keep the arrival order.
        for name in os.listdir(f"{landing}/ingest_date=2024-04-0{i + 1}"):
            os.utime(f"{landing}/ingest_date=2024-04-0{i + 1}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    return spark.read.schema(BRONZE_SCHEMA).parquet(landing)


def test_streaming_silver_and_counts_equal_batch(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    bronze = _files(spark, landing)
    countries = read_table(spark, small_dir, "country_codes")
    want = build_silver(bronze, countries, None).drop("_loaded_at")

    silver = st.StreamingSilver(spark, os.path.join(scratch_dir, "silver"), countries)
    stream = st.bronze_stream(spark, landing, BRONZE_SCHEMA, files_per_batch=1)
    silver.run(stream, os.path.join(scratch_dir, "ck_silver"))
    got = silver.read().drop("_loaded_at")
    assert normalized(got.collect()) == normalized(want.collect())
    assert {r["player_id"] for r in got.collect()} == {"b", "c", "e"}

    sink = os.path.join(scratch_dir, "counts")
    st.registration_counts(
        st.bronze_stream(spark, landing, BRONZE_SCHEMA, 1), sink, os.path.join(scratch_dir, "ck_counts")
    )
    counts = VersionedTable(spark, sink).read()
    expected = want.groupBy("registration_date", "platform_code").agg(F.count(F.lit(1)).alias("players"))
    assert normalized(counts.collect()) == normalized(expected.collect())

    # A restart with no new files changes nothing.
    st.registration_counts(
        st.bronze_stream(spark, landing, BRONZE_SCHEMA, 1), sink, os.path.join(scratch_dir, "ck_counts")
    )
    assert normalized(VersionedTable(spark, sink).read().collect()) == normalized(expected.collect())
    silver.run(st.bronze_stream(spark, landing, BRONZE_SCHEMA, 1), os.path.join(scratch_dir, "ck_silver"))
    assert normalized(silver.read().drop("_loaded_at").collect()) == normalized(want.collect())


def test_quarantine_feed_appends_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _files(spark, landing)
    sink = os.path.join(scratch_dir, "feed")
    ck = os.path.join(scratch_dir, "ck")
    for _ in range(2):
        st.quarantine_feed(st.bronze_stream(spark, landing, BRONZE_SCHEMA, 1), sink, ck)
    rows = spark.read.parquet(sink).collect()
    assert sorted((r["quarantine_reason"], r["player_id"]) for r in rows) == [
        ("missing_created_at", "d"),
        ("missing_player_id", None),
    ]
    assert spark.read.parquet(sink).columns == st.FEED_COLUMNS


def test_counts_resume_after_a_stop_with_new_files(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    sink = os.path.join(scratch_dir, "counts")
    ck = os.path.join(scratch_dir, "ck")
    _files(spark, landing, only={0, 1})
    st.registration_counts(st.bronze_stream(spark, landing, BRONZE_SCHEMA, 1), sink, ck)
    bronze = _files(spark, landing, only={2, 3})
    st.registration_counts(st.bronze_stream(spark, landing, BRONZE_SCHEMA, 1), sink, ck)
    countries = read_table(spark, small_dir, "country_codes")
    want = build_silver(bronze, countries, None).groupBy("registration_date", "platform_code").agg(
        F.count(F.lit(1)).alias("players")
    )
    assert normalized(VersionedTable(spark, sink).read().collect()) == normalized(want.collect())


def test_a_later_batch_leaves_stored_files_untouched(spark, small_dir, scratch_dir):
    landing, root, ck = (os.path.join(scratch_dir, name) for name in ("landing", "silver", "ck"))
    silver = st.StreamingSilver(spark, root, read_table(spark, small_dir, "country_codes"))
    stored = lambda: {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}
    _files(spark, landing, only={0, 1})
    silver.run(st.bronze_stream(spark, landing, BRONZE_SCHEMA), ck)
    before = stored()
    _files(spark, landing, only={2})
    silver.run(st.bronze_stream(spark, landing, BRONZE_SCHEMA), ck)
    assert before and before.items() < stored().items()
    assert {r["player_id"]: r["platform_code"] for r in silver.read().collect()}.keys() == {"b", "c"}


def test_stored_copies_stay_in_proportion_to_players(spark, scratch_dir):
    landing, kept, ck = (os.path.join(scratch_dir, name) for name in ("landing", "kept", "ck"))
    copies = st.KeptCopies(spark, kept)
    stored = []
    for day in range(1, 6):  # every day brings both players again; b's earliest copy comes on the fourth
        rows = [_row("a", t(day), t(day, 20), src=f"f{day}"), _row("b", t(10 - day if day < 4 else day - 3), t(day, 20), src=f"f{day}")]
        spark.createDataFrame(rows, BRONZE_DDL).coalesce(1).write.mode("append").parquet(landing)
        copies.run(st.bronze_stream(spark, landing, BRONZE_SCHEMA), ck)
        stored.append(copies.read().count())
    assert stored == [2, 4, 2, 4, 2]
    earliest = {r["player_id"]: r["_source_file"] for r in kept_copies(copies.read()).collect()}
    assert earliest == {"a": "f1", "b": "f4"}
