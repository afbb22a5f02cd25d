"""Streaming jobs: bronze read as a file stream feeding quarantine, silver and live counts.

Each job follows the bronze table's files as a stream in a fresh folder, runs
until every available file is processed, and returns the maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs.ingest import as_file_glob
from rollcall.jobs.warehouse import inputs
from rollcall.session import new_work_dir
from rollcall.settings import DEFAULT, Settings
from rollcall.sources.storage import VersionedTable
from rollcall.sources.tables import BRONZE_SCHEMA, table_path
from rollcall.streaming import tables as st


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs(spark, tables_dir)
    return st.bronze_stream(spark, as_file_glob(table_path(tables_dir, "raw_registrations")), BRONZE_SCHEMA)


def streaming_quarantine_feed(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every bronze row with no player id or sign-up time, appended as it arrives."""
    root = new_work_dir(spark, "quarantine_feed")
    st.quarantine_feed(_bronze(spark, tables_dir), f"{root}/feed", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/feed").select(*st.FEED_COLUMNS)


def streaming_silver_upsert(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Silver kept current from the bronze stream by upserting each micro-batch."""
    root = new_work_dir(spark, "silver_stream")
    silver = st.StreamingSilver(spark, root, inputs(spark, tables_dir).country_codes)
    silver.run(_bronze(spark, tables_dir), f"{root}/_checkpoint")
    return silver.read()


def streaming_registration_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Real players per sign-up day and platform, maintained from the bronze stream."""
    root = new_work_dir(spark, "registration_counts")
    st.registration_counts(_bronze(spark, tables_dir), f"{root}/counts", f"{root}/_checkpoint")
    return VersionedTable(spark, f"{root}/counts").read().select("registration_date", "platform_code", "players")
