"""Benchmark passages in documents, by a prefix-filtered join.

A benchmark item is a set of windows of ``window`` words (a shorter item is one
window), and a window a run of overlapping shingles of three words. Documents
keep only shingles that some item holds. These are counted over all documents;
in order of rarity, the rarest shingle of a window is its prefix, and equal
windows have equal prefixes. So windows are joined on that one shingle, its
position and the length, and then compared shingle by shingle.

Everything here is DataFrame operations. Only the keys of the items' shingles
are broadcast, and only up to ``BROADCAST_KEYS`` of them; above, Spark joins by
shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.shipping import stage

SHINGLE = 3
BROADCAST_KEYS = 2_000_000  # of 8 bytes each
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CLOSING = 0  # stands for the end of a document in the list of its shingles


def split_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters; A to Z become lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), _BETWEEN), "")


def _shingles(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(size))
    return F.expr(f"if(size({words}) < {size}, array(), transform(sequence(0, greatest(size({words}), {size}) - {size}), i -> xxhash64({parts})))")


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """One row per item and different window: ``item``, ``length`` in words, ``size`` of its shingles and their hashes."""
    worded = items.select(F.col(id_col).cast("string").alias("item"), split_words(F.col(text_col)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = worded.select("item", "words", F.explode(starts).alias("start")).select("item", F.slice("words", F.col("start"), window).alias("cut"))
    sized = cut.select("item", F.size("cut").alias("length"), F.least(F.size("cut"), F.lit(SHINGLE)).alias("size"), "cut")
    shingles = F.when(F.col("size") == 1, _shingles("cut", 1)).when(F.col("size") == 2, _shingles("cut", 2)).otherwise(_shingles("cut", SHINGLE))
    return sized.select("item", "length", "size", shingles.alias("shingles")).distinct()


def find_benchmark_passages(
    documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10
) -> DataFrame:
    """Find the words of each document that lie in a passage of a benchmark item.

    Returns the document's id, ``text_hash``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window), ``items`` (sorted ids of the items with such
    windows) and ``contaminated`` (any hit). Null and empty texts have no words
    and no hits; items without a word match nothing, and an item without an id
    marks its words but isn't listed. Repeated rows are judged
    alike; other columns are left out; an empty table gives no rows.
    """
    windows = stage(item_windows(items, window, item_id_col, item_text_col), "item-windows")
    sizes = sorted({SHINGLE, *(r["size"] for r in windows.select("size").distinct().collect())})  # 1 to SHINGLE
    keys = windows.select(F.explode("shingles").alias("shingle")).distinct()
    keys = keys.unionAll(keys.sparkSession.range(1).select(F.lit(_CLOSING).cast("long").alias("shingle"))).distinct()
    small = F.broadcast if keys.count() <= BROADCAST_KEYS else lambda df: df
    keys = small(keys)

    worded = documents.select(id_col, F.xxhash64(text_col).alias("text_hash"), split_words(F.col(text_col)).alias("words"))
    found = None
    for size in sizes:
        closing = F.array(F.lit(_CLOSING).cast("long")) if size == SHINGLE else F.array().cast("array<bigint>")
        row = worded.select(id_col, "text_hash", F.size("words").alias("n_words"), F.lit(size).alias("size"), F.concat(_shingles("words", size), closing).alias("all"))
        # The outer form, as Spark would test a plain one's list for size before, word by word.
        part = row.select(id_col, "text_hash", "n_words", "size", F.posexplode_outer("all").alias("place", "shingle")).join(keys, "shingle")
        found = part if found is None else found.unionAll(part)
    found = stage(found, "benchmark-shingles")

    document = [id_col, "text_hash"]
    held = found.where(F.col("shingle") != _CLOSING)
    counts = small(held.groupBy("shingle").count())  # one row for each key at most, so that a common one fills no task
    ranked = held.join(counts, "shingle").dropDuplicates([*document, "size", "place"])
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # 1 to window
    here = Window.partitionBy(*document, "size").orderBy("place")
    runs = [
        F.struct(F.lit(n).alias("length"), F.collect_list(F.struct("count", "shingle")).over(here.rangeBetween(0, max(n - SHINGLE, 0))).alias("run"))
        for n in lengths
    ]
    rarest = lambda run: F.array_min(run)["shingle"]
    whole = (F.size("w.run") == F.greatest(F.col("w.length") - SHINGLE + 1, F.lit(1))) & (F.col("size") == F.least(F.col("w.length"), F.lit(SHINGLE)))
    spans = (
        ranked.select(*document, "size", "place", F.array(*runs).alias("runs") if runs else F.array().cast("array<struct<length:int,run:array<struct<count:bigint,shingle:bigint>>>>").alias("runs"))
        .select(*document, "size", "place", F.explode("runs").alias("w"))
        .where(whole)
        .select(*document, "place", F.col("w.length").alias("length"), rarest(F.col("w.run")).alias("prefix"), F.col("w.run.shingle").alias("run"))
        .withColumn("prefix_place", F.array_position("run", F.col("prefix")))
    )
    different = windows.groupBy("length", "shingles").agg(F.sort_array(F.collect_set("item")).alias("items"))
    prefixes = (
        different.select("length", "shingles", "items", F.posexplode("shingles").alias("prefix_place", "shingle"))
        .join(counts, "shingle")
        .groupBy("length", "shingles")
        .agg(F.min(F.struct("count", "shingle", "prefix_place")).alias("least"), F.first("items").alias("items"))
        .select(F.col("length").alias("w_length"), "shingles", "items", F.col("least.shingle").alias("w_prefix"), (F.col("least.prefix_place") + 1).alias("w_place"))
    )
    same = (F.col("prefix") == F.col("w_prefix")) & (F.col("prefix_place") == F.col("w_place")) & (F.col("length") == F.col("w_length")) & (F.col("run") == F.col("shingles"))
    hits = spans.join(prefixes, same).select(*document, "place", (F.col("place") + F.col("length")).alias("end"), "items")
    before = Window.partitionBy(*document).orderBy("place", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("place", F.coalesce(F.max("end").over(before), F.lit(0))))
    judged = (
        hits.withColumn("fresh", fresh)
        .groupBy(*document)
        .agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .withColumnsRenamed({id_col: "hit_id", "text_hash": "hit_hash"})
    )
    every = found.where(F.col("shingle") == _CLOSING)
    return every.join(judged, F.col(id_col).eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left").select(
        id_col,
        "text_hash",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
