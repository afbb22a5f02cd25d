"""Tables maintained from bronze read as a stream.

* ``quarantine_feed``: an append-only sink of rejected rows.
* ``StreamingSilver``: silver over the players' earliest copies.
* ``registration_counts``: real players per sign-up day and platform.

All three run with the ``availableNow`` trigger and a checkpoint, so a run
processes what has arrived and stops, and a restart resumes without loss or
repeats.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.text import alias_map
from rollcall.operators.clean import exclude_flagged, quarantine_rows
from rollcall.plans.silver import BRONZE_COLUMNS, QUARANTINE_RULES, build_silver, kept_copies
from rollcall.session import StateLog
from rollcall.sources.storage import VersionedTable
from rollcall.sources.tables import BRONZE_SCHEMA

FEED_COLUMNS = ["quarantine_reason", "player_id", "created_at", "_ingested_at", "_source_file"]


def bronze_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Bronze files read as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def quarantine_feed(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every row with no player id or sign-up time, with its reason, to ``sink``."""
    rejected = quarantine_rows(stream, QUARANTINE_RULES).select(*FEED_COLUMNS)
    _run(
        rejected.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )


class KeptCopies:
    """Players' earliest copies, gathered from the bronze stream.

    Each micro-batch is reduced to one copy for each of its players and
    appended; no earlier file is read or rewritten. The earliest of a player's
    stored copies is the earliest of all that arrived, so late and repeated
    copies, and micro-batches run again after a failure, need no care here.
    Internal players are kept too: a later copy must not bring them back.

    When a run leaves more than ``GROWTH`` times the rows of the last compaction,
    the copies are reduced to one for each player in a new folder. So reads stay
    in proportion to the players, and each stored row is rewritten a bounded
    number of times on average. Readers of the old folder are not disturbed.
    """

    SCHEMA = T.StructType([*[BRONZE_SCHEMA[c] for c in BRONZE_COLUMNS], T.StructField("_loaded_at", T.TimestampType())])
    GROWTH = 2

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = StateLog(spark, f"{path}/_compacted")

    def _state(self) -> tuple[str, int]:
        """The folder in use, and its rows when it was last compact (0 before the first run ends)."""
        state = self._log.read()
        return tuple(json.loads(state)) if state else ("first", 0)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        folder, _ = self._state()

        def add(batch: DataFrame, epoch_id: int) -> None:
            kept_copies(batch).withColumn("_loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{self.path}/{folder}")

        _run(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))
        self._compact_if_grown()

    def _compact_if_grown(self) -> None:
        folder, compact_rows = self._state()
        rows = self._read(folder).count()
        if rows <= self.GROWTH * compact_rows:
            return
        if compact_rows:  # the first run's copies are the measure for later ones
            old, folder = folder, uuid.uuid4().hex
            kept_copies(self._read(old)).write.parquet(f"{self.path}/{folder}")
            rows = self._read(folder).count()
        self._log.write(json.dumps([folder, rows]))

    def read(self) -> DataFrame:
        """The stored copies, one or more for each player."""
        return self._read(self._state()[0])

    def _read(self, folder: str) -> DataFrame:
        try:
            return self.spark.read.schema(self.SCHEMA).parquet(f"{self.path}/{folder}")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":  # nothing has arrived yet
                return self.spark.createDataFrame([], self.SCHEMA)
            raise


class StreamingSilver:
    """Silver of all bronze rows that the stream has brought so far."""

    def __init__(self, spark: SparkSession, root: str, countries: DataFrame):
        self.copies = KeptCopies(spark, f"{root}/kept")
        self.countries = countries

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        self.copies.run(stream, checkpoint)

    def read(self) -> DataFrame:
        return build_silver(self.copies.read(), self.countries, None)


def registration_counts(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Maintain real players per (sign-up day, platform) in the versioned table ``sink``.

    Each run adds what has arrived to the kept copies and then publishes the
    counts once, so a run that failed in between is made good by the next.
    """
    spark = stream.sparkSession
    copies = KeptCopies(spark, f"{sink}/kept")
    copies.run(stream, checkpoint)
    players = exclude_flagged(kept_copies(copies.read()), "is_internal")
    counts = players.groupBy(F.to_date("created_at").alias("registration_date"), alias_map("platform").alias("platform_code")).agg(
        F.count(F.lit(1)).alias("players")
    )
    VersionedTable(spark, sink).replace(counts)
