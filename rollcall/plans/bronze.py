"""A bronze table that can give rows back, and that takes landing files whose column types vary.

The streamed bronze table only ever grows. This one is kept by landing date, so
rows can leave it again, and it remembers the files it has loaded apart from
their rows: a file whose rows were withdrawn or erased isn't loaded again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.session import literal_rows
from rollcall.sources.storage import PartitionedTable
from rollcall.sources.tables import BRONZE_SCHEMA
from rollcall.streaming.ingest import add_lineage

_NANOS = "spark.sql.legacy.parquet.nanosAsLong"


@contextmanager
def _nanoseconds_as_numbers(spark: SparkSession) -> Iterator[None]:
    """Spark has no type for nanoseconds; within this block it reads such times as whole numbers."""
    before = spark.conf.get(_NANOS)
    spark.conf.set(_NANOS, "true")
    try:
        yield
    finally:
        spark.conf.set(_NANOS, before)


def as_declared(name: str, have: T.DataType, want: T.DataType) -> Column:
    """Column ``name`` in the type bronze declares for it; a value that this type can't hold stops the job.

    Whole numbers in a time column are nanoseconds, cut to microseconds. NaN is
    a missing number. Between other types, only NULL can be carried over.
    """
    column = F.col(name)
    if have == want:
        return column
    if isinstance(want, T.TimestampType) and isinstance(have, T.LongType):
        return F.timestamp_micros(F.expr(f"(`{name}` - pmod(`{name}`, 1000)) div 1000"))
    if isinstance(want, T.TimestampType) and isinstance(have, T.TimestampNTZType):
        return column.cast(want)
    value, fits = F.lit(None), column.isNull()
    if isinstance(have, T.NumericType) and isinstance(want, T.NumericType):
        number = F.when(~F.isnan(column), column) if isinstance(have, T.FractionalType) else column
        value = number.try_cast(want)
        fits = number.eqNullSafe(value.cast(have))
    problem = F.concat(F.lit(f"{name} is {want.simpleString()} in bronze and can't hold "), column.cast("string"), F.lit(" from "), F.col("_source_file"))
    return F.when(fits, value.cast(want)).otherwise(F.raise_error(problem))


class Bronze:
    """Bronze rows by landing date under ``root``, and the files they came from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = PartitionedTable(spark, f"{self.root}/rows", "ingest_date", BRONZE_SCHEMA)

    def _remember(self, files: DataFrame) -> None:
        files.select("_source_file").write.mode("append").parquet(f"{self.root}/_loaded_files")

    def _unseen(self, landing: str) -> list[tuple[str, str, str]]:
        """Files that were never loaded: where to read them, their name in bronze, and their landing date."""
        listed = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(landing)
        day = F.regexp_extract("path", "/ingest_date=([^/]+)/", 1)
        files = listed.select("path", F.col("_metadata.file_path").alias("_source_file"), day.alias("day"))
        try:
            files = files.join(self.spark.read.schema("_source_file string").parquet(f"{self.root}/_loaded_files"), "_source_file", "left_anti")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":  # nothing was loaded yet
                raise
        return [tuple(row) for row in files.select("path", "_source_file", "day").collect()]

    def adopt(self, rows: DataFrame) -> None:
        """Start from a bronze table that exists already; its files count as loaded."""
        if self.table.version() is None:
            self._remember(rows.select("_source_file").distinct())
            self.table.replace_partitions(rows, [])

    def load(self, landing: str, load_time: datetime) -> int:
        """Load each unseen file below ``landing/ingest_date=<day>/`` once; returns how many there were.

        Files are read in groups of equal column types. Their names are kept after
        their rows: when a load stops in between, the next one replaces those
        rows. A value that bronze can't hold stops the load before any row is added.
        """
        files = self._unseen(landing)
        if not files:
            return 0
        reader = lambda: self.spark.read.option("basePath", landing)
        with _nanoseconds_as_numbers(self.spark):
            with ThreadPoolExecutor(max_workers=16) as pool:
                schemas = pool.map(lambda file: reader().parquet(file[0]).schema.json(), files)
                alike: dict[str, list[str]] = {}
                for (path, _, _), schema in zip(files, schemas):
                    alike.setdefault(schema, []).append(path)
            new = reduce(DataFrame.unionByName, [self._declared(reader(), schema, paths, load_time) for schema, paths in alike.items()])
            names = literal_rows(self.spark, [(name,) for _, name, _ in files], "_source_file string")
            days = sorted({day for _, _, day in files})
            self.table.replace_partitions(self.table.read(days).join(names, "_source_file", "left_anti").unionByName(new), days)
        self._remember(names)
        return len(files)

    def _declared(self, reader, schema: str, paths: list[str], load_time: datetime) -> DataFrame:
        """The rows of files with one schema, in the columns and types of bronze."""
        rows = add_lineage(reader.schema(T.StructType.fromJson(json.loads(schema))).parquet(*paths), load_time)
        types = {field.name: field.dataType for field in rows.schema.fields}
        return rows.select(
            *[(as_declared(f.name, types[f.name], f.dataType) if f.name in types else F.lit(None).cast(f.dataType)).alias(f.name) for f in BRONZE_SCHEMA.fields]
        )
