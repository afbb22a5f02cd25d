"""Helpers for work that runs in Python on the executors."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollcall.session import new_work_dir

_SLICE_BYTES = 4 << 20


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per Spark context."""
    context = spark.sparkContext
    if any(name.startswith("rollcall-") for name in context._python_includes or []):
        return
    root = Path(__file__).resolve().parents[1]
    name = tempfile.mkdtemp(prefix="rollcall-") + "/rollcall-package"
    context.addPyFile(shutil.make_archive(name, "zip", root.parent, root.name))


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that any executor can read again, so a
    lost executor never repeats the work before this point.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: int, most: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a text column holds about ``most`` bytes; a longer single text stays whole."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
