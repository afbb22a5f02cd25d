"""Token ids in Parquet files that can be read in parts.

One row per document, in ascending order of id, with its ids as a list column.
The files' settings suit selective reads: small row groups in order of id, so
that a filter on id or size skips most of them; page indexes, which Spark's
Parquet writer adds, to skip pages within; delta encoding for the counts, and
dictionaries for the ids, whose pages hold few different values.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.shipping import ship_package, slices
from rollcall.llm.tokens import loaded, tokenizer_json

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where no dictionary is used
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.dictionary.page.size": str(1 << 20),
}


def write_token_files(
    documents: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end_id: int = 2
) -> None:
    """Tokenize ``documents`` and write ``path`` in ascending order of id.

    Each text's ids are followed by ``end_id``; a null or empty text is that id
    alone. Null ids come first; rows with the same id are ordered by a hash of the text.
    Columns: the id, ``before`` (ids before the document in its part),
    ``n_tokens``, ``tokens`` and ``part`` (the file's place in the order). An empty table gives
    a table without rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    definition = tokenizer_json(tokenizer)
    out = T.StructType(
        [T.StructField(id_col, documents.schema[id_col].dataType), T.StructField("before", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.ArrayType(T.IntegerType(), False))]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, before = loaded(definition), 0
        for batch in slices(batches, 1):
            ids, counts = coder.encode(batch.column(1), end_id)
            ends = pa.array([0, *counts.cumsum()], pa.int32())
            tokens = pa.ListArray.from_arrays(ends, pa.array(ids.view("<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(before + counts.cumsum() - counts), pa.array(counts), tokens], names=out.fieldNames())
            before += len(ids)

    order = [F.col(id_col), F.xxhash64(text_col)]
    ordered = documents.select(id_col, text_col).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = ordered.mapInArrow(encode, out).withColumn("part", F.spark_partition_id())
    rows.write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``write_token_files`` with ``start``, the ids of all documents before each.

    The counts of the parts give where a part starts. They are broadcast: one
    row for each partition that wrote a file, so ids are never shuffled.
    """
    rows = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size")).select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before")).drop("before", "part")
