"""History, replay and upkeep of silver: against brute force, and with runs that stop half way or are repeated."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rollcall.jobs import ingest, maintenance
from rollcall.operators.dedup import dedup_first
from rollcall.operators.privacy import coarsen_small_cells
from rollcall.plans import silver as silver_plans
from rollcall.plans.history import replay_reconciliation
from rollcall.plans.silver import build_silver, kept_copies, kept_copies_in_place, silver_as_of
from rollcall.settings import Settings
from rollcall.sources.tables import BRONZE_SCHEMA, LOOKUP_SCHEMAS, Inputs
from tests.made_up import LOOKUPS, account, at, copy, write_tables


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame(LOOKUPS["country_codes"], LOOKUP_SCHEMAS["country_codes"])


def _content(table):
    return sorted(map(str, table.read().collect()))


def test_history_opens_a_period_for_each_new_state(spark, scratch_dir):
    first, second, third, fourth = (at(6, n, 5) for n in (2, 5, 9, 12))
    bronze = [
        copy(account("p", at(6, 1)), first),
        copy(account("p", at(6, 1), " WINDOWS", "USA"), second),  # only spelled differently
        copy(account("p", at(6, 1), "ps5"), third),
        copy(account("p", at(6, 1)), fourth),  # back to the first state
        copy(account("q", at(6, 1), consent=None), first),
        copy(account(None, at(6, 1)), first),
    ]
    later_file = list(copy(account("q", at(6, 1), consent=True), first))
    later_file[12] += "-b"  # another file of the same load, with a larger name
    accounts = [account("p", at(6, 1), internal=True), account("q", at(6, 1)), account("q", at(6, 1), "ios"), account("r", at(6, 1), None, None, consent=None, internal=None)]
    found = maintenance.player_change_history(spark, write_tables(spark, f"{scratch_dir}/t", [*bronze, tuple(later_file)], accounts)).collect()
    naive, now = lambda t: t.replace(tzinfo=None), dt.datetime(2024, 7, 1, 8)
    assert sorted(map(tuple, found)) == [
        ("p", naive(first), naive(third), False, "pc", "US", True, False),
        ("p", naive(third), naive(fourth), False, "ps5", "US", True, False),
        ("p", naive(fourth), now, False, "pc", "US", True, False),
        ("p", now, None, True, "pc", "US", True, True),
        ("q", naive(first), None, True, "pc", "US", True, False),
        ("r", now, None, True, "unknown", "XX", None, None),
    ]


def test_replay_equals_a_silver_built_for_each_load(spark, small_dir):
    t = Inputs(spark, small_dir)
    loads = sorted(r[0] for r in t.raw_daily_counts.select(F.col("_ingested_at").cast("string")).distinct().collect())
    counts = t.raw_daily_counts.where(F.col("_ingested_at").cast("string").isin(loads[70:90:9]) | (F.col("_ingested_at").cast("string") == loads[-1]))
    settings = Settings()
    found = replay_reconciliation(t.raw_registrations, counts, settings.reconcile_days, settings.reconcile_tolerance).collect()
    snapshots = [r.asDict() for r in counts.collect()]
    checked = 0
    for load in {r["loaded_at"] for r in found}:
        silver = silver_as_of(t.raw_registrations, t.country_codes, load.replace(tzinfo=dt.timezone.utc))
        players = Counter(r[0] for r in silver.select("registration_date").collect())
        for row in (r for r in found if r["loaded_at"] == load):
            files = Counter()
            for s in snapshots:
                if s["registration_date"] == row["registration_date"] and s["_ingested_at"] <= load:
                    files[s["_ingested_at"], s["_source_file"]] += s["registration_count"]
            source, here = files[max(files)], players[row["registration_date"]]
            assert (row["source_count"], row["warehouse_count"]) == (source, here)
            assert row["failed"] == (200 * abs(source - here) > max(200, source))
            checked += 1
    assert checked >= 21


def test_coarsened_cells_lose_no_row(spark):
    draw = random.Random(3)
    cells = Counter(("d", draw.choice("ab"), draw.choice("xyz"), draw.choice("11111123456")) for _ in range(150))
    levels = [["day", "a", "b", "c"], ["day", "a", "b"], ["day", "a"], ["day"]]
    want, left = [], dict(cells)
    for level, names in enumerate(levels):
        groups = Counter()
        for cell, n in left.items():
            groups[cell[: len(names)]] += n
        stay = {g for g, n in groups.items() if n >= 10 or level == 3}
        want += [(level, *g, *[None] * (4 - len(g)), n if n >= 10 else None, n < 10) for g, n in groups.items() if g in stay]
        left = {cell: n for cell, n in left.items() if cell[: len(names)] not in stay}
    frame = spark.createDataFrame([(*cell, n) for cell, n in cells.items()], "day string, a string, b string, c string, n long")
    assert sorted(map(str, map(tuple, coarsen_small_cells(frame, levels, 10).collect()))) == sorted(map(str, want))
    assert {row[0] for row in want} >= {0, 1}


def test_counts_are_loaded_once_beside_the_older_ones(spark, scratch_dir):
    folder = write_tables(spark, f"{scratch_dir}/t", accounts=[account("a", at(6, 29)), account("b", at(6, 29)), account("c", at(6, 30))])
    old = spark.createDataFrame([(at(6, 29).date(), 5, at(6, 30, 5), "/old", at(6, 30).date())] * 2, "registration_date date, registration_count long, _ingested_at timestamp, _source_file string, ingest_date date")
    old.write.parquet(f"{folder}/raw_daily_counts.parquet")
    for _ in range(2):
        found = ingest.source_counts_load(spark, folder).collect()
        assert sorted((str(r["registration_date"]), r["registration_count"], str(r["_ingested_at"]), str(r["ingest_date"])) for r in found) == [
            ("2024-06-29", 2, "2024-07-01 08:00:00", "2024-07-01"), *[("2024-06-29", 5, "2024-06-30 05:00:00", "2024-06-30")] * 2, ("2024-06-30", 1, "2024-07-01 08:00:00", "2024-07-01"),
        ]
        assert len({r["_source_file"] for r in found}) == 2


def test_only_players_with_several_copies_are_compared(spark, scratch_dir, monkeypatch):
    rows = [copy(account(f"p{n}", at(6, 3))) for n in range(40)] + [copy(account(None, at(6, 3))), copy(account("x", None), at(6, 4))]
    rows += [copy(account("p1", at(6, 2), "ios")), copy(account("p2", at(6, 3), "ios"), at(6, 20)), copy(account("p3", at(6, 3)))]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    expected = sorted(map(str, kept_copies(bronze).collect()))
    compared = []
    monkeypatch.setattr(silver_plans, "dedup_first", lambda df, *args: compared.append(df) or dedup_first(df, *args))
    assert sorted(map(str, kept_copies_in_place(bronze, f"{scratch_dir}/ids").collect())) == expected
    assert {"p1", "p2", "p3"} <= {row["player_id"] for row in compared[0].collect()} and compared[0].count() < 12
