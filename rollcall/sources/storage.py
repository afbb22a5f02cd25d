"""Table storage on plain Parquet: full rebuilds, partitioned writes and versioned tables.

Tables live in folders. A rebuild writes a complete new version and only then
points readers at it, so a failed write never leaves readers with half a
table, and a table can be rebuilt from a plan that reads its own previous
version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.session import StateLog, literal_rows

_POINTER = "_current"
# Ids and hashed keys are hexadecimal text, which takes about half the room this way.
_COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what is there.

    With ``partition_by``, rows are first rebalanced on the partition columns
    (adaptive execution splits oversized partitions and merges small ones) and
    sorted inside each task, so each task writes few files, one at a time.
    """
    writer_df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite").option("compression", _COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_rebuild(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Fully replace the table at ``path`` with ``df`` and return the new table.

    The new rows are staged as a new version first (``VersionedTable``), so a
    plan that reads the table's current version can rebuild it.
    """
    return VersionedTable(df.sparkSession, path).replace(df, partition_by)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written by ``write_table`` with the column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


class VersionedTable:
    """A table whose readers see one complete version at a time.

    Versions are folders ``<root>/v_<id>``; a log of pointers,
    ``<root>/_current``, names the readable one last. ``stage`` writes a version
    without exposing it; ``publish`` moves the pointer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write a new version; readers keep the current one."""
        path = f"{self.root}/v_{uuid.uuid4().hex}"
        write_table(df, path, partition_by)
        return path

    def publish(self, version_path: str) -> None:
        """Point readers at a staged version."""
        StateLog(self.spark, f"{self.root}/{_POINTER}").write(version_path)

    def current_path(self) -> str | None:
        return StateLog(self.spark, f"{self.root}/{_POINTER}").read()

    def read(self, schema=None) -> DataFrame | None:
        """The published version, or None before the first publish."""
        path = self.current_path()
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Stage ``df`` as a new version, publish it and return it read back."""
        path = self.stage(df, partition_by)
        self.publish(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no rows (reads at most one row)."""
    return len(df.select(F.lit(1)).take(1)) == 0


# Partitions up to this size are compacted to one file, larger ones to files of about this size.
FILE_BYTES = 128 << 20
# Up to this many keys go to every task that looks for them, so that the rows they're compared with needn't move.
FEW_KEYS = 500_000
# Up to this many go there as single bits (80 MB), so that only rows that may have such a key move.
MANY_KEYS = 40_000_000
BITS_PER_KEY = 16


def by_count(keys: DataFrame, count: int) -> DataFrame:
    """``keys`` for the right side of a join, broadcast only if they are few: Spark would go by the size of packed files."""
    return keys.hint("broadcast" if count <= FEW_KEYS else "merge")


def mark_possible(rows: DataFrame, keys: DataFrame, key: str, count: int) -> DataFrame:
    """``rows`` with a column ``_possible``, false where ``key`` is surely not among the ``count`` ``keys``.

    Each key sets one of ``BITS_PER_KEY`` times as many bits, by its hash, and the
    bits go to every task. Of the rows with another key, about one in
    ``BITS_PER_KEY`` meets a bit that is set.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS_PER_KEY * count).cast("long"))
    block, bit = F.shiftright(place, 15), place.bitwiseAND(F.lit(32767))  # a bitmap has 32,768 bits
    bits = keys.where(F.col(key).isNotNull()).select(block.alias("_block"), bit.alias("_bit"))
    bits = bits.repartition("_block").groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bits), block == F.col("_block"), "left").select(*rows.columns, is_set.alias("_possible"))


_ENTRY = "part string, run string, newest bigint, rows bigint, files bigint, bytes bigint"


class Partition(NamedTuple):
    """One live partition of a table version.

    ``part`` is the partition's text value and ``run`` names the files that hold
    it; ``newest`` is in microseconds.
    """

    part: str
    run: str
    newest: int | None
    rows: int
    files: int
    bytes: int


class PartitionedTable:
    """A table partitioned by one column, versioned per partition.

    Files live under ``<root>/data/<col>=<value>/_v=<run id>/``. A version is a
    manifest, one row per live partition (``Partition``), kept under
    ``<root>/_manifests/<run id>``; the pointer ``<root>/_current`` names the
    readable manifest. A run writes new files only for the partitions it changes
    and then publishes a manifest that swaps those partitions in, so untouched
    partitions are never rewritten, a partition that ends up empty simply leaves
    the manifest, and readers see either the old or the new version, never a mix.
    A run that stops before it publishes changes nothing for readers.
    """

    def __init__(self, spark: SparkSession, root: str, partition_col: str, schema: T.StructType, newest_col: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_col = partition_col
        self.schema = schema
        self.newest_col = newest_col
        self._manifest: list[Partition] | None = None  # this writer's last published manifest
        self._frames: dict[tuple[str, ...], DataFrame] = {}  # reads of the current version, listed once

    @property
    def data_root(self) -> str:
        return f"{self.root}/data"

    def _pointer(self) -> VersionedTable:
        return VersionedTable(self.spark, self.root)

    def version(self) -> str | None:
        """What names the readable version, for ``read_version``; None before the first write."""
        return self._pointer().current_path()

    def _entries(self, version: str) -> list[Partition]:
        rows = self.spark.read.schema(_ENTRY).parquet(version).collect()
        return sorted((Partition(*row) for row in rows), key=lambda entry: entry.part)

    def manifest(self) -> list[Partition]:
        """The live partitions, by their text value.

        The list is read once and then kept, since this object is the table's
        only writer and updates it on every publish.
        """
        if self._manifest is None:
            version = self.version()
            if version is None:
                return []
            self._manifest = self._entries(version)
        return list(self._manifest)

    def newest(self) -> int | None:
        """The newest ``newest_col`` of the readable version in microseconds, from its manifest."""
        return max((entry.newest for entry in self.manifest() if entry.newest is not None), default=None)

    def changed_since(self, version: str | None) -> list[str]:
        """The partitions whose files differ from an earlier version's, those that left included; all without one."""
        old = {} if version is None else {entry.part: entry.run for entry in self._entries(version)}
        new = {entry.part: entry.run for entry in self.manifest()}
        return sorted(part for part in old | new if old.get(part) != new.get(part))

    def _leaf(self, part: str, run: str) -> str:
        return f"{self.data_root}/{self.partition_col}={part}/_v={run}"

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """The readable version, optionally only some partitions (by their text value)."""
        wanted = None if parts is None else set(parts)
        return self._read([entry for entry in self.manifest() if wanted is None or entry.part in wanted])

    def read_version(self, version: str) -> DataFrame:
        """An earlier version, as it was; its files stay when later ones are written."""
        return self._read(self._entries(version))

    def _read(self, entries: Sequence[Partition]) -> DataFrame:
        paths = tuple(self._leaf(entry.part, entry.run) for entry in entries)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        if paths not in self._frames:
            self._frames[paths] = self._files(*paths).select(*self.schema.fieldNames())
        return self._frames[paths]

    def _files(self, *paths: str) -> DataFrame:
        with_run = T.StructType([*self.schema.fields, T.StructField("_v", T.StringType())])
        return self.spark.read.schema(with_run).option("basePath", self.data_root).parquet(*paths)

    def _written(self, run: str) -> list[Partition]:
        """Manifest entries of the partitions that a run wrote."""
        try:
            files = self._files(self._leaf("*", run))
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":  # the run had no rows
                return []
            raise
        part = F.coalesce(F.col(self.partition_col).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
        newest = F.unix_micros(self.newest_col) if self.newest_col else F.lit(None).cast("long")
        file = [part.alias("part"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")]
        per_file = files.groupBy(*file).agg(F.max(newest).alias("newest"), F.count(F.lit(1)).alias("rows"))
        found = per_file.groupBy("part").agg(F.max("newest"), F.sum("rows"), F.count(F.lit(1)), F.sum("size")).collect()
        return [Partition(part, run, *rest) for part, *rest in found]

    def replace_partitions(self, content: DataFrame, touched: Sequence[str], files: int | None = None, together: bool = False) -> str:
        """Publish a version whose ``touched`` partitions hold exactly ``content``.

        ``content`` must hold only rows of touched partitions. With ``files``,
        each partition gets at most that many. ``together`` says that each
        partition's rows lie together already, as those of a table partitioned by
        the same column do: they are written where they are, in about as many
        files as they came from. Returns the run id.
        """
        run = uuid.uuid4().hex
        rows = content.select(*self.schema.fieldNames()).withColumn("_v", F.lit(run))
        if files is None and not together:
            rows = rows.hint("rebalance", self.partition_col)
        elif files is not None:
            # A task writes one file for each partition it has rows of.
            rows = rows.repartition(self.partition_col, F.pmod(F.xxhash64(*self.schema.fieldNames()), F.lit(files)))
        rows.sortWithinPartitions(self.partition_col).write.mode("append").option("compression", _COMPRESSION).partitionBy(self.partition_col, "_v").parquet(self.data_root)
        written = self._written(run)
        touched_set = {*touched, *(entry.part for entry in written)}
        entries = [entry for entry in self.manifest() if entry.part not in touched_set] + written
        manifest_path = f"{self.root}/_manifests/{run}"
        literal_rows(self.spark, entries, _ENTRY).coalesce(1).write.mode("overwrite").parquet(manifest_path)
        self._pointer().publish(manifest_path)
        self._manifest = sorted(entries, key=lambda entry: entry.part)
        self._frames = {}
        return run

    def _worth_marking(self, count: int) -> bool:
        """Whether keys are too many to send whole, but few enough for most rows to stay where they are."""
        return FEW_KEYS < count <= min(MANY_KEYS, sum(entry.rows for entry in self.manifest()) // 3)

    def others_stay(self, count: int) -> bool:
        """Whether ``not_among`` leaves most rows where they lie when ``count`` keys are taken out."""
        return count <= FEW_KEYS or self._worth_marking(count)

    def among(self, rows: DataFrame, keys: DataFrame, key: str, count: int) -> DataFrame:
        """Those of the table's ``rows`` whose ``key`` is one of the ``count`` ``keys``."""
        if self._worth_marking(count):
            rows = mark_possible(rows, keys, key, count).where("_possible").drop("_possible")
        return rows.join(by_count(keys, count), key, "left_semi")

    def not_among(self, rows: DataFrame, keys: DataFrame, key: str, count: int) -> DataFrame:
        """The other ones; those that had to move for it are brought together by partition again."""
        if not self._worth_marking(count):
            return rows.join(by_count(keys, count), key, "left_anti")
        marked = mark_possible(rows, keys, key, count)
        moved = marked.where("_possible").join(by_count(keys, count), key, "left_anti").hint("rebalance", self.partition_col)
        return marked.where("not _possible").unionByName(moved).drop("_possible")

    def delete(self, keys: DataFrame, key: str) -> int:
        """Remove the rows whose ``key`` is in ``keys``; returns how many.

        Only partitions that hold such rows are rewritten. Without any, the
        version stays as it is, so a repeated delete changes nothing.
        """
        keys = keys.select(key).where(F.col(key).isNotNull()).distinct().persist()
        part = F.col(self.partition_col).cast("string").alias("part")
        gone = self.among(self.read().select(part, key), keys, key, keys.count()).groupBy(key, "part").agg(F.count(F.lit(1)).alias("rows")).persist()
        try:
            found = gone.groupBy("part").agg(F.count(F.lit(1)).alias("keys"), F.sum("rows").alias("rows")).collect()
            if found:
                touched = [row["part"] or "__HIVE_DEFAULT_PARTITION__" for row in found]
                count = sum(row["keys"] for row in found)
                rest = self.not_among(self.read(touched), gone.select(key).distinct(), key, count)
                self.replace_partitions(rest, touched, None, self.others_stay(count))
        finally:
            gone.unpersist()
            keys.unpersist()
        return sum(row["rows"] for row in found)

    def compact(self, file_bytes: int = FILE_BYTES) -> list[str]:
        """Merge small files; returns the partitions that were rewritten.

        A partition of up to ``file_bytes`` ends up in one file, a larger one in
        about as many as its size calls for, never in more than it has. Partitions
        that are compact already are left alone. No row changes.
        """
        loose: dict[int, list[str]] = {}
        for entry in self.manifest():
            files = max(1, -(-entry.bytes // file_bytes))
            if files < entry.files:
                loose.setdefault(files, []).append(entry.part)
        for files, parts in sorted(loose.items()):
            self.replace_partitions(self.read(parts), parts, files)
        return sorted(part for parts in loose.values() for part in parts)
