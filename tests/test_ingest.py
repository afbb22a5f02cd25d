"""Bronze file ingest, extract and incremental merge behaviour across runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rollcall.jobs import ingest
from rollcall.sources.tables import ACCOUNT_SCHEMA, read_table
from tests.oracle import normalized

ACCOUNT_COLS = [f.name for f in ACCOUNT_SCHEMA.fields]


def test_bronze_ingest_holds_every_source_row_once(spark, small_dir):
    bronze = ingest.bronze_file_ingest(spark, small_dir)
    accounts = read_table(spark, small_dir, "accounts")
    assert normalized(bronze.select(*ACCOUNT_COLS).collect()) == normalized(accounts.collect())
    lineage = bronze.agg(
        F.count_if(F.col("_ingested_at").isNull()).alias("a"),
        F.count_if(F.col("_source_file").isNull()).alias("b"),
        F.count_distinct("_ingested_at").alias("loads"),
    ).first()
    assert lineage["a"] == 0 and lineage["b"] == 0 and lineage["loads"] == 1


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def _bronze_row(pid, created, ingested, platform="pc", internal=False, src="f1"):
    return (pid, created, platform, "US", "billing", 1990, None, "1.0", internal, True, None, ingested, src, ingested.date())


BRONZE_DDL = (
    "player_id string, created_at timestamp, platform string, country_code string, country_source string, "
    "birth_year int, campaign_id string, app_version string, is_internal boolean, consent_analytics boolean, "
    "referral_code string, _ingested_at timestamp, _source_file string, ingest_date date"
)
