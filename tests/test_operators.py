"""Operators on small hand-written rows: cleaning rules, boundaries and checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from rollcall.functions.dates import calendar_attributes, date_spine
from rollcall.functions.keys import salted_hash, surrogate_key
from rollcall.operators.aggregates import pipeline_status, suppress_small_cells
from rollcall.operators.clean import quarantine_rows
from rollcall.operators.dedup import dedup_first, latest_snapshot
from rollcall.plans.fact import build_fact
from rollcall.plans.silver import build_silver
from rollcall.settings import UTC
from rollcall.sources.storage import table_rebuild
from rollcall.sources.tables import BRONZE_SCHEMA, read_table, seed_load

BRONZE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE_SCHEMA.fields)
T0 = dt.datetime(2024, 3, 8, 12, 0, tzinfo=UTC)
AS_OF = dt.datetime(2024, 3, 9, 5, 0, tzinfo=UTC)


def _row(pid, platform, country, year, campaign, internal=False, created=T0, loaded=None, source="billing", src="f1"):
    loaded = loaded or dt.datetime(2024, 3, 9, 5, 0, tzinfo=UTC)
    return (pid, created, platform, country, source, year, campaign, "1.0", internal, True, None, loaded, src, loaded.date())


def test_silver_and_fact_cleaning_rules(spark, small_dir):
    later = dt.datetime(2024, 3, 10, 5, 0, tzinfo=UTC)
    rows = [
        _row("p1", " Steam ", "usa", 2000, None),
        _row("p1", "xbox", "US", 2000, None, loaded=later),  # later copy: dropped
        _row("p2", "XSX", " gb ", 2012, " cmp_s1_launch ", internal=None),
        _row("p3", "stadia", "UK", 2011, "CMP_S1_LAUNCH"),
        _row("p4", None, None, 1899, "  "),
        _row("p5", "iPad", "JPN", 1903, None),
        _row("p6", "android", "XXX", 1904, None),
        _row("p7", "switch", "FR\t", 2024, "__organic__"),
        _row("p8", "ps5", "DE", 2025, None, source=" billing"),
        _row("p9", "pc", "US", 1990, None, internal=True),
        _row(None, "pc", "US", 1990, None),
        _row("p10", "pc", "US", 1990, None, created=None),
        _row("", "Windows", "de", 1990, "cmp_qa_smoke", source=None),
    ]
    bronze = spark.createDataFrame(rows, BRONZE_DDL)
    countries = read_table(spark, small_dir, "country_codes")
    bands = read_table(spark, small_dir, "age_bands")
    campaigns = read_table(spark, small_dir, "campaigns")
    silver = build_silver(bronze, countries, AS_OF)
    got = {r["player_id"]: r for r in silver.collect()}
    assert set(got) == {"p1", "p2", "p3", "p4", "p5", "p6", "p7", "p8", ""}
    expect = {
        "p1": ("pc", "US", 2000, None),
        "p2": ("xbox", "GB", 2012, "cmp_s1_launch"),
        "p3": ("unknown", "XX", 2011, "CMP_S1_LAUNCH"),
        "p4": ("unknown", "XX", None, None),
        "p5": ("ios", "JP", 1903, None),
        "p6": ("android", "XX", 1904, None),
        "p7": ("switch", "XX", 2024, "__organic__"),
        "p8": ("ps5", "DE", None, None),
        "": ("pc", "DE", 1990, "cmp_qa_smoke"),
    }
    for pid, (platform, country, year, campaign) in expect.items():
        r = got[pid]
        assert (r["platform_code"], r["country_code"], r["birth_year"], r["campaign_id"]) == (platform, country, year, campaign), pid
    assert got["p8"]["country_source"] == " billing"
    assert got[""]["country_source"] == "unknown"
    assert all(r["is_internal"] is False for r in got.values())

    fact = build_fact(silver, bands, campaigns, "test-salt")
    keys = {r["player_key"]: r for r in fact.collect()}
    band = {r["age_band_label"]: surrogate_key_value(spark, r["age_band_label"]) for r in bands.collect()}
    def channel(cid):
        return surrogate_key_value(spark, cid)

    p = {pid: keys[hash_value(spark, pid)] for pid in got}
    assert p["p1"]["age_band_key"] == band["18-24"] and p["p1"]["channel_key"] == channel("__organic__")
    assert p["p2"]["age_band_key"] == band["Under 13"] and p["p2"]["channel_key"] == channel("cmp_s1_launch")
    assert p["p3"]["age_band_key"] == band["13-15"] and p["p3"]["channel_key"] == channel("__unknown__")
    assert p["p4"]["age_band_key"] == band["Unknown"] and p["p4"]["channel_key"] == channel("__organic__")
    assert p["p5"]["age_band_key"] == band["Unknown"]  # age 121
    assert p["p6"]["age_band_key"] == band["65+"]  # age 120
    assert p["p7"]["age_band_key"] == band["Under 13"] and p["p7"]["channel_key"] == channel("__unknown__")
    assert p["p1"]["date_key"] == 20240308

    quarantined = quarantine_rows(bronze, [("player_id", "missing_player_id"), ("created_at", "missing_created_at")])
    assert sorted((r["quarantine_reason"], r["player_id"]) for r in quarantined.collect()) == [
        ("missing_created_at", "p10"),
        ("missing_player_id", None),
    ]


def surrogate_key_value(spark, value):
    return spark.range(1).select(surrogate_key(F.lit(value))).first()[0]


def hash_value(spark, value):
    return spark.range(1).select(salted_hash(F.lit(value), "test-salt", spark)).first()[0]


def test_salted_hash_known_value_and_masked_plan(spark):
    df = spark.createDataFrame([("p1",)], "player_id string").select(
        salted_hash("player_id", "test-salt", spark).alias("k")
    )
    assert df.first()["k"] == "ebd6a8c62072b17a3086a446fe8bcd425e202c02c32bfcd7adf546568005f112"
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    assert "sha2" in buffer.getvalue() and "test-salt" not in buffer.getvalue()


def test_small_cells_are_hidden_below_ten(spark):
    df = spark.createDataFrame([("a", 9), ("b", 10), ("c", 1)], "cell string, n long")
    out = {r["cell"]: (r["registration_count"], r["is_suppressed"]) for r in suppress_small_cells(df, "n", 10).collect()}
    assert out == {"a": (None, True), "b": (10, False), "c": (None, True)}


def test_calendar_attributes_of_a_sunday(spark):
    days = calendar_attributes(date_spine(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 8)))
    sunday = days.where("date_day = date'2024-01-07'").first()
    assert sunday["date_key"] == 20240107
    assert sunday["week_start"] == dt.datetime(2024, 1, 1)
    assert sunday["is_weekend"] is True and sunday["quarter"] == 1 and sunday["year_month"] == "2024-01"
    assert days.count() == 8


def test_dedup_orders_ties_on_file_then_all_columns(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame(
        [("p", t, t, "f2", "b"), ("p", t, t, "f1", "z"), ("p", t, t, "f1", "a"), ("q", None, t, "f9", "c")],
        "player_id string, created_at timestamp, _ingested_at timestamp, _source_file string, platform string",
    )
    kept = {r["player_id"]: (r["_source_file"], r["platform"]) for r in dedup_first(df).collect()}
    assert kept == {"p": ("f1", "a"), "q": ("f9", "c")}
    latest = {r["player_id"]: r["_source_file"] for r in latest_snapshot(df, "player_id", ["_ingested_at", "_source_file"]).collect()}
    assert latest == {"p": "f2", "q": "f9"}


def test_status_row_exists_for_an_empty_fact(spark):
    fact = spark.createDataFrame([], "registration_date date")
    silver = spark.createDataFrame([], "registered_at timestamp")
    row = pipeline_status(fact, silver, AS_OF).collect()
    assert len(row) == 1 and row[0]["total_players"] == 0 and row[0]["data_as_of_date"] is None


def test_seed_load_keeps_text_region_and_null_bounds(spark, scratch_dir):
    path = os.path.join(scratch_dir, "age_bands.csv")
    with open(path, "w") as fh:
        fh.write("age_band_label,min_age,max_age,is_minor,sort_order\n55+,55,120,false,7\nUnknown,,,false,99\n")
    rows = {r["age_band_label"]: r for r in seed_load(spark, path, "age_bands").collect()}
    assert rows["Unknown"]["min_age"] is None and rows["55+"]["max_age"] == 120
    cpath = os.path.join(scratch_dir, "countries.csv")
    with open(cpath, "w") as fh:
        fh.write("country_code,alpha3,country_name,region\nUS,USA,United States,NA\n")
    assert seed_load(spark, cpath, "country_codes").first()["region"] == "NA"


def test_table_rebuild_can_read_its_own_previous_version(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    first = table_rebuild(spark.createDataFrame([(1,), (2,)], "x int"), path)
    second = table_rebuild(first.select((F.col("x") * 10).alias("x")), path)
    assert sorted(r["x"] for r in second.collect()) == [10, 20]


def test_band_join_takes_inclusive_bounds_across_bins(spark):
    from rollcall.operators import joins

    bands = spark.createDataFrame(
        [("a", 0, 12), ("b", 13, 40), ("c", 41, 120), ("Unknown", None, None), ("wide", 200, 260)],
        "age_band_label string, min_age int, max_age int",
    )
    ages = spark.createDataFrame([(1, 0), (2, 12), (3, 13), (4, 120), (5, 121), (6, None), (7, 230)], "id int, age int")
    binned = {r["id"]: r["age_band_label"] for r in joins.band_join(ages, "age", bands).collect()}
    assert binned == {1: "a", 2: "a", 3: "b", 4: "c", 5: "Unknown", 6: "Unknown", 7: "wide"}
