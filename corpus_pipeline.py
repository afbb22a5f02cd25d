"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables_dir) and returns what it keeps, with the
columns of ``docs``; the last returns packed sequences. ``run`` writes the
result of each stage to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import decontamination, language, packing, quality, simhash
from rollcall.llm.shipping import stage


def _with_rest(docs: DataFrame) -> DataFrame:
    """Id, text and all other columns as one, ``rest``, whatever they are called."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("doc_id", "text").alias("rest"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in any language, also where no document says its own; texts without a letter go."""
    found = language.identify_language(_with_rest(docs), language.train_language_model(docs), carry=("text", "rest"))
    return found.where("lang_pred is distinct from 'und'").select("doc_id", "text", "rest.*")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the quality classifier."""
    model = quality.train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.judge_quality(_with_rest(docs), model, carry=("text", "rest")).where("kept").select("doc_id", "text", "rest.*")


def _keyed(rows: DataFrame, text_hash: Column, *columns: Column) -> DataFrame:
    """``columns`` behind two that tell documents apart and are never null: ``key`` from the id, and ``hash`` from the text."""
    return rows.select(F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit("")).alias("key"), text_hash.alias("hash"), *columns)


def _matching(docs: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs``, as ``row``, whose id and text hash are, or are not, among ``chosen`` (doc_id, text_hash)."""
    rows = _keyed(docs, F.xxhash64("text"), F.struct("*").alias("row"))
    return rows.join(_keyed(chosen, F.col("text_hash")), ["key", "hash"], how)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; of repeated rows, one."""
    groups = simhash.group_near_duplicates(docs)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    kept = _matching(docs, first.select("first.doc_id", "first.text_hash"), "left_semi")
    # Repeated rows share the join's keys, so they already lie together and no text moves again.
    return kept.dropDuplicates(["key", "hash"]).select("row.*")


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _matching(docs, found.where("contaminated").select("doc_id", "text_hash"), "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", one_of_each),
    ("decontamination", no_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, keep in STAGES:
        docs = stage(keep(spark, docs, tables_dir), f"corpus-{name}")
    return docs
