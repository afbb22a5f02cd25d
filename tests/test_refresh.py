"""Gold refreshed by day equals a full rebuild, also after a stop; edited lookups are tried out apart."""

from __future__ import annotations

import pytest

from rollcall.operators.dedup import dedup_first
from rollcall.plans.refresh import try_lookups
from rollcall.plans.silver import build_silver
from rollcall.settings import Settings
from rollcall.sources.tables import BRONZE_SCHEMA, LOOKUP_SCHEMAS
from tests.made_up import LOOKUPS, account, at, copy


@pytest.fixture(scope="module")
def lookups(spark):
    return {name: spark.createDataFrame(rows, LOOKUP_SCHEMAS[name]) for name, rows in LOOKUPS.items()}


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_trial_shows_who_moves_and_checks_the_edited_lookups(spark, lookups, scratch_dir, monkeypatch):
    dedups = []
    monkeypatch.setattr("rollcall.plans.silver.dedup_first", lambda *args: dedups.append(args) or dedup_first(*args))
    players = [
        *[account(f"old{n}", at(6, 3), born=1950) for n in range(2)], account("cn", at(6, 3), country="cn"), account("both", at(6, 4), country="CHN", born=1950),
        account("same", at(6, 3)), account("listed", at(6, 3), campaign="c3"), account("c1", at(6, 3), campaign="c1"),
    ]
    bronze = spark.createDataFrame([copy(a) for a in players], BRONZE_SCHEMA)
    edit = {
        "age_bands": [("Child", 0, 17, True, 1), ("Adult", 18, 64, False, 2), ("Senior", 65, 120, False, 3), ("Unknown", None, None, False, 99)],
        "country_codes": [*LOOKUPS["country_codes"], ("CN", "CHN", "China", "APAC"), ("CN", "CHN", "China", "APAC")],
        "campaigns": [("c1", "Paid", "Gamma"), ("c2", "Paid", "Beta"), ("c3", "Paid", "Alpha")],
    }
    edited = {name: spark.createDataFrame(rows, LOOKUP_SCHEMAS[name]) for name, rows in edit.items() if name != "country_codes"}
    edited["country_codes"] = spark.createDataFrame(edit["country_codes"][:-1], LOOKUP_SCHEMAS["country_codes"])
    moves, found = try_lookups(spark, bronze, lookups, edited, f"{scratch_dir}/good", Settings())
    assert len(dedups) == 1  # both builds start from the same copies
    assert sorted(map(tuple, moves.collect())) == [
        ("United States", "United States", "Adult", "Adult", "Unknown", "Paid", 1),
        ("United States", "United States", "Adult", "Senior", "Organic", "Organic", 2),
        ("Unknown", "China", "Adult", "Adult", "Organic", "Organic", 1),
        ("Unknown", "China", "Adult", "Senior", "Organic", "Organic", 1),
    ]
    assert {r["check_name"]: r["violations"] for r in found.collect() if r["failed"]} == {}
    twice = {"country_codes": spark.createDataFrame(edit["country_codes"], LOOKUP_SCHEMAS["country_codes"])}
    _, found = try_lookups(spark, bronze, lookups, twice, f"{scratch_dir}/bad", Settings())
    assert {"seed_key_checks", "dimension_key_checks"} <= {r["check_name"] for r in found.collect() if r["failed"]}
