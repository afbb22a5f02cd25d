"""Invariants of the warehouse on sample data and on generated dirty rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.jobs import warehouse
from rollcall.plans import marts
from rollcall.settings import UTC, Settings
from rollcall.sources.tables import BRONZE_SCHEMA, read_table

BRONZE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE_SCHEMA.fields)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_warehouse_invariants(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    g = warehouse.gold(spark, tables)
    n_silver, n_fact = g.silver.count(), g.fact.count()
    assert n_silver == n_fact
    assert g.silver.select("player_id").distinct().count() == n_silver
    assert g.fact.select("player_key").distinct().count() == n_fact
    cells = marts.star_cells(g)
    assert cells.agg(F.sum("n")).first()[0] == n_fact
    agg = marts.daily_aggregate(g, 10)
    shown = agg.where("registration_count is not null")
    assert shown.where("registration_count < 10").count() == 0
    assert agg.where("is_suppressed = (registration_count is not null)").count() == 0


PLATFORMS = st.sampled_from([None, "", "pc", " Steam ", "XSX", "iPad", "stadia", "PS5 ", "pc "])
COUNTRIES = st.sampled_from([None, "", "us", " gb ", "JPN", "UK", "XXX", "IT", "de\t"])
CAMPAIGNS = st.sampled_from([None, "", "  ", "cmp_s1_launch", " cmp_s1_launch ", "CMP_S1_LAUNCH", "cmp_qa_smoke"])
IDS = st.sampled_from([None, "", "p1", "p2", "p3", "P1", " p1"])

row_strategy = st.tuples(
    IDS,
    st.one_of(st.none(), st.integers(0, 400)),  # sign-up hour offset
    PLATFORMS,
    COUNTRIES,
    st.sampled_from([None, "billing", "IP_GEO", " billing"]),
    st.one_of(st.none(), st.sampled_from([0, 1899, 1900, 1990, 2012, 2024, 2025, 9999])),
    CAMPAIGNS,
    st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.booleans()),
    st.integers(0, 3),  # load number
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=0, max_size=25))
def test_generated_bronze_keeps_invariants(spark, small_dir, rows):
    base = dt.datetime(2024, 2, 1, tzinfo=UTC)
    data = []
    for pid, hours, platform, country, source, year, campaign, internal, consent, load in rows:
        created = None if hours is None else base + dt.timedelta(hours=hours)
        loaded = base + dt.timedelta(days=20 + load)
        data.append((pid, created, platform, country, source, year, campaign, "1.0", internal, consent, None,
                     loaded, f"f{load}", loaded.date()))
    bronze = spark.createDataFrame(data, BRONZE_DDL)
    lookups = [read_table(spark, small_dir, n) for n in ("country_codes", "platforms", "age_bands", "campaigns")]
    g = marts.build_gold(spark, bronze, *lookups, Settings())
    silver = g.silver.collect()
    valid_ids = {r[0] for r in data if r[0] is not None and r[1] is not None}
    assert len({r["player_id"] for r in silver}) == len(silver)
    assert {r["player_id"] for r in silver} <= valid_ids
    assert g.fact.count() == len(silver)
    agg = marts.daily_aggregate(g, 10).collect()
    assert all(r["registration_count"] is None or r["registration_count"] >= 10 for r in agg)
    assert sum(r["n"] for r in marts.star_cells(g).collect()) == len(silver)
