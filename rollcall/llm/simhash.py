"""SimHash near-duplicates, found through anchor points.

Fingerprints of 64 bits link when at most three bits differ. Then one half of
32 bits has at most one differing bit. The anchors for a half are the words of
the Hamming code on 31 bits: every value lies within distance 1 of exactly one
of them, its home. A value that differs from another in one bit lies within
distance 2 of the other's home. So each fingerprint is placed at its home and
copied to all anchors within distance 2, 16 at most, and compared per anchor.
With 2**26 anchors for each half, few fingerprints meet.

Documents with equal fingerprints count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.shipping import ship_package, slices, stage

SHINGLE = 3
SEED = 42
_HALF_BITS = (1 << 31) - 1


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The signed SimHash of a text's word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # bytes: ASCII letters and blanks only
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), runs), dtype="<u8")
    ones = sum(np.unpackbits(hashes[k : k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for k in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE) -> DataFrame:
    """Each document's id and ``bits``, its fingerprint as a signed number."""
    ship_package(documents.sparkSession)
    out = T.StructType([T.StructField(id_col, documents.schema[id_col].dataType), T.StructField("text_hash", T.LongType()), T.StructField("bits", T.LongType())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            bits = [fingerprint(text.as_py(), shingle) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits, pa.int64())], names=out.fieldNames())

    return documents.select(id_col, F.xxhash64(text_col).alias("text_hash"), text_col).mapInArrow(mark, out)


def _flip(value: Column, place: Column) -> Column:
    """``value`` with the bit at ``place``, counted from 1, turned; place 0 leaves it."""
    return value.bitwiseXOR(F.when(place == 0, F.lit(0)).otherwise(F.call_function("shiftleft", F.lit(1), (place - 1).cast("int"))).cast("long"))


def _syndrome(value: Column) -> Column:
    """0 for a word of the Hamming code on 31 bits, else the place of the bit that makes it one."""
    out = F.lit(0)
    for k in range(5):
        mask = sum(1 << (place - 1) for place in range(1, 32) if place >> k & 1)
        out = out + F.bit_count(value.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1)) * F.lit(1 << k)
    return out


def near_pairs(distinct: DataFrame, most_bits: int = 3) -> DataFrame:
    """All pairs of different ``bits`` that differ in at most ``most_bits`` of 64 (3 at most)."""
    if not 0 <= most_bits <= 3:
        raise ValueError("anchors cover distances up to 3")
    halves = distinct.select("bits", F.explode(F.array(F.lit(0), F.lit(32))).alias("half"))
    halves = halves.withColumn("value", F.expr("shiftrightunsigned(bits, half)").bitwiseAND(F.lit(_HALF_BITS)))
    halves = halves.withColumn("off", _syndrome(F.col("value")).cast("int"))
    home = halves.select("half", _flip(F.col("value"), F.col("off")).alias("anchor"), "bits")
    # Besides the home, the anchors within distance 2 differ in two bits whose places combine to the syndrome.
    pairs = F.expr("filter(sequence(0, 31), i -> i < (i ^ off) and (off > 0 or i = 0))")
    near = halves.withColumn("i", F.explode(F.when(F.col("off") == 0, F.array(F.lit(0))).otherwise(pairs)))
    other = F.when(F.col("off") == 0, F.lit(0)).otherwise(F.col("i").bitwiseXOR(F.col("off")))
    near = near.select("half", _flip(_flip(F.col("value"), F.col("i")), other).alias("anchor"), F.col("bits").alias("other"))
    close = (F.col("bits") != F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= most_bits)
    # Spark estimates the copies by the size of what they are made from, and would broadcast all of them through the driver.
    return home.join(near.hint("merge"), ["half", "anchor"]).where(close).select(F.greatest("bits", "other").alias("a"), F.least("bits", "other").alias("b")).distinct()


def connect(pairs: DataFrame) -> DataFrame:
    """The smallest value reachable from each value in ``pairs`` (a > b): ``node`` and ``root``.

    Alternates two steps that only point values at smaller ones they are
    connected to, until nothing changes; the number of rounds grows with the
    logarithm of the longest chain.
    """
    links, state = stage(pairs.select("a", "b"), "links"), None
    while True:
        # Large step: every larger neighbour of a value is pointed at its smallest one.
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        # Small step: a value and its smaller neighbours are pointed at the smallest of them.
        large = stage(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = stage(small.unionAll(least.select("a", F.col("root").alias("b"))).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def group_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, most_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns the id, ``text_hash``, ``bits``, ``fingerprint`` (16 hexadecimal
    digits), ``root`` (the group's smallest ``bits``) and ``component_id``, the
    group's smallest id. Texts without words have fingerprint zero and are linked
    like others. Repeated rows fall into one group; null ids are never the
    smallest unless a group has no other; an empty table gives no rows.
    """
    marked = stage(fingerprints(documents, id_col, text_col, shingle), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min(id_col).alias("first_id"))
    roots = connect(near_pairs(distinct.select("bits"), most_bits))
    rooted = distinct.join(roots, F.col("bits") == F.col("node"), "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    rooted = stage(rooted, "fingerprint-roots")
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(groups, "root").select("bits", "root", "component_id"), "bits").select(
        id_col, "text_hash", "bits", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "root", "component_id"
    )
