"""Jobs without an exact SQL statement: approximate profiles and complementary suppression."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb

from rollcall.jobs import privacy
from rollcall.operators.privacy import complementary_suppression


def _brute_force(cells, k_groups):
    """Plain-Python rounds of the secondary suppression rule."""
    hidden = {c["key"]: c["primary"] for c in cells}
    while True:
        marks = set()
        for group_of in k_groups:
            groups = {}
            for c in cells:
                groups.setdefault(group_of(c), []).append(c)
            for members in groups.values():
                n_hidden = sum(hidden[c["key"]] for c in members)
                shown = [c for c in members if not hidden[c["key"]]]
                if n_hidden == 1 and shown:
                    pick = min(shown, key=lambda c: (c["n"], c["key"][1:]))
                    marks.add(pick["key"])
        if not marks:
            return hidden
        for m in marks:
            hidden[m] = True


def test_complementary_suppression_matches_brute_force(spark, scratch_dir):
    rng = random.Random(7)
    rows = []
    for day in range(1, 6):
        d = dt.date(2024, 5, day)
        for i in range(rng.randint(1, 7)):
            region = rng.choice(["NA", "EMEA"])
            n = rng.choice([1, 2, 3, 9, 10, 11, 25, 40])
            rows.append((d, f"c{i % 3}", f"p{i}", rng.choice(["18-24", "25-34"]), "Organic", region, n))
    # Repeated counts force the tie-break on the cell key.
    rows.append((dt.date(2024, 5, 6), "c0", "p0", "18-24", "Organic", "NA", 4))
    rows.append((dt.date(2024, 5, 6), "c0", "p1", "18-24", "Organic", "NA", 12))
    rows.append((dt.date(2024, 5, 6), "c0", "p2", "18-24", "Organic", "NA", 12))
    keys = {}
    for r in rows:
        keys[r[:5]] = r
    rows = list(keys.values())
    df = spark.createDataFrame(
        rows,
        "registration_date date, country_name string, platform_name string, age_band_label string, "
        "channel string, region string, n long",
    ).selectExpr("*", "n < 10 as is_suppressed", "n < 10 as primary")
    key = ["registration_date", "country_name", "platform_name", "age_band_label", "channel"]
    out = complementary_suppression(
        df, [["registration_date"], ["registration_date", "region"]], key, os.path.join(scratch_dir, "rounds")
    )
    got = {tuple(r[k] for k in key): r["is_suppressed"] for r in out.collect()}
    cells = [{"key": r[:5], "n": r[6], "region": r[5], "primary": r[6] < 10} for r in rows]
    want = _brute_force(cells, [lambda c: c["key"][0], lambda c: (c["key"][0], c["region"])])
    assert got == want


def test_complementary_suppression_job_leaves_no_single_hidden_cell(spark, small_dir):
    out = privacy.complementary_suppression(spark, small_dir)
    rows = out.collect()
    assert rows
    assert all((r["registration_count"] is None) == r["is_suppressed"] for r in rows)
    assert all(r["is_suppressed"] for r in rows if r["primary"])
    assert all(r["registration_count"] >= 10 for r in rows if not r["is_suppressed"])
    for group_of in (lambda r: r["registration_date"], lambda r: (r["registration_date"], r["region"])):
        groups = {}
        for r in rows:
            groups.setdefault(group_of(r), []).append(r)
        for members in groups.values():
            hidden = sum(r["is_suppressed"] for r in members)
            assert hidden != 1 or all(r["is_suppressed"] for r in members)


def test_silver_partition_health_accounts_for_every_row(spark, small_dir):
    from rollcall.jobs import audits

    health = audits.silver_partition_health(spark, small_dir).collect()
    silver_rows = privacy.silver(spark, small_dir).count()
    assert sum(r["rows"] for r in health) == silver_rows
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in health)
    assert len({r["registration_date"] for r in health}) == len(health)
