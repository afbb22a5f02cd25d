"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm import alignment, chat, decontamination, html_text, jaccard, language, manifest, packing, quality, sharding, simhash, token_files, toxicity
from rollcall.llm.shipping import ship_package
from rollcall.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """A fixed fold of each row, from its id."""
    return F.crc32(F.col(column).cast("string")) % folds


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's base counts and whether it is good enough to train on."""
    documents = _table(spark, tables_dir, "documents")
    model = quality.train_quality_model(documents, _table(spark, tables_dir, "labels"))
    return quality.judge_quality(documents, model)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and a digest of which."""
    found = decontamination.find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; one fold in five is kept out of training to measure by."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.train_toxicity_model(documents, labels.where(_fold("doc_id", 5) != 0))
    return toxicity.score_toxicity(documents, model).select("doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training, and sum up what reading them back gives."""
    read = chat.read_examples(chat.expand_replies(turns))
    sha = lambda column: F.sha2(F.col(column).cast("binary"), 256)
    return read.select(
        "conv_id", "n_turns", sha("turns").alias("turns_sha256"), F.length("replies").cast("long").alias("loss_chars"), sha("replies").alias("loss_sha256"), "formatted_chars"
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files, and read back where each begins and a checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path)
    ship_package(spark)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(3)
            ends = tokens.offsets.to_numpy()
            data = memoryview(tokens.values.to_numpy().astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=[*batch.schema.names[:3], "ids_crc32"])

    rows = token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "tokens")
    return rows.mapInArrow(check, T.StructType([*rows.schema.fields[:3], T.StructField("ids_crc32", T.LongType())]))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; one fold in three is kept out of training to measure by."""
    documents = _table(spark, tables_dir, "documents")
    model = language.train_language_model(documents.where(_fold("doc_id", 3) != 1))
    found = language.identify_language(documents, model)
    return found.select("doc_id", F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences: where each piece lies, and a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents, with their texts, uniformly to eight shards with equally many rows; sizes and checksums are of the dealt texts."""
    dealt = sharding.shuffle_into_shards(_table(spark, tables_dir, "documents"), 8)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.group_near_duplicates(_table(spark, tables_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, tables_dir, "pages")
    return html_text.extract_main_text(pages, html_text.train_page_model(pages))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return alignment.align_documents(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of different shingles and the group of documents with nearly the same ones."""
    return jaccard.group_similar_documents(_table(spark, tables_dir, "documents"))


def verify_copies(documents: DataFrame) -> DataFrame:
    """Build the manifest of the documents, and check by each one's proof whether ``copied_text`` is its text still.

    The proof is the row's siblings up to the root; a copy's digest and the proof
    give the root again only if nothing was changed.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    copy = manifest.leaf_digest([F.col("copied_text" if c == "text" else c) for c in columns])
    changed = F.when(~F.col("copied_text").eqNullSafe(F.col("text")), copy)
    found = manifest.build_manifest(documents, "source", "doc_id", columns, {"copy": changed})
    proof = F.array_join(F.transform("path", lambda siblings: F.concat(siblings["left"], siblings["right"])), "")
    folded = found.select("doc_id", "leaf", "subroot", "root", manifest.digest(proof).alias("proof_sha256"), manifest.fold(F.coalesce("copy", "leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
