"""Session helpers: UTC clock, the shared work folder, and small values kept there."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def use_utc(spark: SparkSession) -> SparkSession:
    """Make date functions work in UTC: every date in this library is a UTC date."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``; when a session has none (a local
    session), the SQL warehouse folder is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/rollcall/{purpose}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, purpose: str, tables_dir: str) -> str:
    """The folder under the shared root that every run of a job over ``tables_dir`` uses."""
    return f"{shared_root(spark)}/rollcall/{purpose}/{sha256(tables_dir.encode()).hexdigest()[:16]}"


class StateLog:
    """A small value that readers always find whole, kept as numbered text entries in a folder.

    A write adds an entry and touches no earlier one, and Spark shows an entry
    only when it is complete. So a write that fails leaves the last value
    readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _newest(self) -> tuple[int, str | None]:
        try:
            entries = self.spark.read.option("recursiveFileLookup", False).text(self.path)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return 0, None
            raise
        if "entry" not in entries.columns:  # no entry is complete yet
            return 0, None
        rows = entries.select(F.col("entry").cast("long").alias("entry"), "value").orderBy(F.desc("entry")).take(1)
        return (rows[0]["entry"], rows[0]["value"]) if rows else (0, None)

    def read(self) -> str | None:
        """The last complete value, or None before the first."""
        return self._newest()[1]

    def write(self, value: str) -> None:
        """Add a value of one line."""
        number = self._newest()[0] + 1
        literal_rows(self.spark, [(value,)], "value string").coalesce(1).write.mode("append").text(f"{self.path}/entry={number}")


class RunLog:
    """What the last finished run of a job left, so that repeating that run does nothing twice."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = StateLog(spark, path)

    def once(self, run_time: datetime, work: Callable[[], dict]) -> dict:
        """Do ``work`` for a run time and keep its result, or give the result back if that run is finished."""
        last = json.loads(self.log.read() or "{}")
        if last.get("run") != run_time.isoformat():
            last = {"run": run_time.isoformat(), "left": work()}
            self.log.write(json.dumps(last))
        return last["left"]


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str | StructType) -> DataFrame:
    """A small DataFrame of literal rows, built inside the JVM.

    For bookkeeping rows (pointers, manifests, cursors, check summaries). The
    rows travel as one JSON text literal that Spark parses, so no Python
    worker is started to read them (as ``createDataFrame`` on Python rows
    would) and the plan holds one literal however many rows there are.
    """
    struct = schema if isinstance(schema, StructType) else _parse_schema(spark, schema)
    names = [f.name for f in struct.fields]
    payload = json.dumps([dict(zip(names, row)) for row in rows], default=str)
    array_type = ArrayType(struct)
    return spark.range(1).select(F.inline(F.from_json(F.lit(payload), array_type)))


_SCHEMAS: dict[str, StructType] = {}


def _parse_schema(spark: SparkSession, ddl: str) -> StructType:
    """The schema a DDL string describes (no job runs)."""
    if ddl not in _SCHEMAS:
        _SCHEMAS[ddl] = spark.createDataFrame([], ddl).schema
    return _SCHEMAS[ddl]
