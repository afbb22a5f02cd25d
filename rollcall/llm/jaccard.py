"""Documents with nearly the same set of word shingles, by a blocked sparse matrix product.

The corpus is a sparse matrix with a row for each different set and a column for
each shingle. The product of the matrix with its transpose counts the shingles
that two rows share. It is taken in two blocks of columns:

1. Each row's rarest shingles, so many that rows which link share one at least.
   Their product gives pairs with a first part of the overlap. Pairs that can't
   reach the overlap their sizes call for, even if all further shingles agree,
   are discarded.
2. The other columns, for the pairs that are left.

Shingles are counted in tiles of the matrix: compressed rows by ranges of
columns, which one task handles at a time. Columns that hold a fixed share of
all rows, like passages that many documents repeat, would fill a tile alone.
They come last in the order of rarity and are never gathered.

A column with many similar rows would give all their pairs. So each row is first
compared with one hub of each column. Rows linked to the same hub belong
together already; only rows that are still apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.shipping import ship_package, slices, stage
from rollcall.llm.simhash import connect
from rollcall.llm.words import hashes, split_words

SHINGLE = 3
LEAST_PERCENT = 90
TILE_SHINGLES = 2_000_000
# A shingle in more than one of so many rows is common; there are at most so many times the mean size of a set.
COMMON_ONE_IN = 1000
_COMMON = np.int32(2**31 - 1)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> list[np.ndarray]:
    """Per text, the sorted 63-bit hashes of its different shingles; a text with fewer words has one of all its words.

    Words stand between white space of ASCII, and A to Z count as lower case.
    """
    words = split_words(pc.ascii_lower(texts))
    word = hashes(words.vocabulary)[words.codes]
    out = []
    for start, end in zip(words.limits[:-1].tolist(), words.limits[1:].tolist()):
        size = min(shingle, end - start)
        own, mixed = word[start:end], np.full(max(0, end - start - size + 1) if size else 0, size, dtype=np.uint64)
        for k in range(size):
            mixed = (mixed ^ own[k : k + len(mixed)]) * _MIX[k % len(_MIX)]
            mixed ^= mixed >> np.uint64(29)
        out.append(np.unique(mixed >> np.uint64(1)).astype(np.int64))
    return out


def _set_key(hashes_of_set: np.ndarray) -> int | None:
    """A 64-bit hash of a set; none for an empty one."""
    from xxhash import xxh64_intdigest

    return int(np.uint64(xxh64_intdigest(hashes_of_set.tobytes())).astype(np.int64)) if len(hashes_of_set) else None


def describe_sets(documents: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Per document its id and text hash, ``row``, the key of its set (null if empty), ``size``, and ``often``, shingles that are frequent nearby."""
    ship_package(documents.sparkSession)
    longs = lambda *names: [T.StructField(c, T.LongType()) for c in names]
    often = T.StructField("often", T.ArrayType(T.StructType(longs("shingle", "rows"))))
    out = T.StructType([T.StructField("id", documents.schema[id_col].dataType), *longs("text_hash", "row", "size"), often])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            sets = shingle_sets(batch.column(2), shingle)
            rows = [_set_key(s) for s in sets]
            found, count = np.unique(np.concatenate([*{r: s for r, s in zip(rows, sets)}.values(), np.zeros(0, np.int64)]), return_counts=True)
            top = count > max(7, len(sets) // COMMON_ONE_IN)
            often = [[{"shingle": s, "rows": n} for s, n in zip(found[top].tolist(), count[top].tolist())], *[None] * (len(sets) - 1)]
            columns = [*batch.columns[:2], pa.array(rows, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(often, pa.list_(pa.struct([("shingle", pa.int64()), ("rows", pa.int64())])))]
            yield pa.RecordBatch.from_arrays(columns, names=out.fieldNames())

    return documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")).mapInArrow(run, out)


# A tile in compressed rows: keys, sizes, numbers of uncommon shingles and numbers of entries here; then the entries with their frequency.
_TILE = {"row": np.int64, "size": np.int32, "plain": np.int32, "entries": np.int32, "shingle": np.int64, "rows": np.int32}
_TILE_SCHEMA = T.StructType([T.StructField("tile", T.IntegerType()), *[T.StructField(c, T.BinaryType()) for c in _TILE]])


def _pack(tile: int, row: np.ndarray, size: np.ndarray, plain: np.ndarray, shingle: np.ndarray, rows: np.ndarray) -> list:
    """One tile from entries in order of row."""
    first = np.flatnonzero(np.diff(row, prepend=row[0] - 1 if len(row) else 0) != 0)
    values = (row[first], size[first], plain[first], np.diff(first, append=len(row)), shingle, rows)
    return [tile, *[v.astype(kind, copy=False).tobytes() for kind, v in zip(_TILE.values(), values)]]


def _unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The entries of several tiles: row, size, plain, shingle, rows."""
    parts = {c: np.frombuffer(b"".join(table[c].to_pylist()), dtype=kind) for c, kind in _TILE.items()}
    return *(np.repeat(parts[c], parts["entries"]) for c in ("row", "size", "plain")), parts["shingle"], parts["rows"]


def _batch(tiles: list[list]) -> pa.RecordBatch:
    columns = list(zip(*tiles)) or [[] for _ in range(1 + len(_TILE))]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]], names=_TILE_SCHEMA.fieldNames())


def _prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of a row's rarest shingles it takes to share one with every row that links."""
    return size + (-percent * size // 100) + 1


def _starts(row: np.ndarray) -> np.ndarray:
    """For each entry, in order of row, where its row begins."""
    new = np.diff(row, prepend=row[0] - 1 if len(row) else 0) != 0
    return np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))


def rare_columns(documents: DataFrame, text_col: str, common: np.ndarray, tiles: int, shingle: int, percent: int) -> DataFrame:
    """The first block of columns: entries (``row``, ``size``, ``shingle``, ``place`` in the row's order of rarity, ``lone``, the row's shingles that no other row has)."""
    known = documents.sparkSession.sparkContext.broadcast(common)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            sets = {_set_key(s): s for s in shingle_sets(batch.column(0), shingle) if len(s)}
            if not sets:
                continue
            each = np.array([len(s) for s in sets.values()])
            row, size, entry = np.repeat(np.array(list(sets), dtype=np.int64), each), np.repeat(each, each), np.concatenate(list(sets.values()))
            frequent = np.isin(entry, known.value)
            owner = np.repeat(np.arange(len(each)), each)
            plain = np.bincount(owner, ~frequent, len(each)).astype(np.int64)[owner]
            # Uncommon shingles go to the tile of their columns. Of common ones, only those among a row's first are of use.
            column = np.where(frequent, -1, entry % tiles)
            order = np.argsort(column, kind="stable")
            limits = np.searchsorted(column[order], np.arange(-1, tiles + 1))
            out = []
            for tile, (a, b) in enumerate(zip(limits[:-1], limits[1:]), -1):
                at = order[a:b]
                if tile < 0 and len(at):
                    rank = np.arange(len(at)) - _starts(row[at])
                    at = at[plain[at] + rank < _prefix(size[at], percent)]
                    tile = -1 - int(row[at[0]] % tiles) if len(at) else -1
                if len(at):
                    out.append(_pack(tile, row[at], size[at], plain[at], entry[at], np.full(len(at), _COMMON if tile < 0 else 0)))
            yield _batch(out)

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        row, size, plain, entry, rows = _unpack(table)
        if key[0].as_py() >= 0:
            order = np.lexsort((row, entry))
            order = order[(np.diff(entry[order], prepend=-1) != 0) | (np.diff(row[order], prepend=0) != 0)]  # equal sets of several batches
            _, at, held = np.unique(entry[order], return_inverse=True, return_counts=True)
            rows = held[at]
            order, rows = order[rows > 1], rows[rows > 1]
            row, size, plain, entry = row[order], size[order], plain[order], entry[order]
        target = row % tiles
        order = np.lexsort((row, target))
        limits = np.searchsorted(target[order], np.arange(tiles + 1))
        parts = [(t, order[a:b]) for t, (a, b) in enumerate(zip(limits[:-1], limits[1:])) if b > a]
        return pa.Table.from_batches([_batch([_pack(t, row[at], size[at], plain[at], entry[at], rows[at]) for t, at in parts])])

    def choose(table: pa.Table) -> pa.Table:
        row, size, plain, entry, rows = _unpack(table)
        order = np.lexsort((entry, rows, row))
        order = order[(np.diff(entry[order], prepend=-1) != 0) | (np.diff(row[order], prepend=0) != 0)]
        row, size, plain, entry, rows = row[order], size[order], plain[order], entry[order], rows[order]
        start = _starts(row)
        shared = np.bincount(start, rows != _COMMON, len(row)).astype(np.int64)[start] if len(row) else start
        lone = plain - shared
        place = np.arange(len(row)) - start + lone
        keep = place < _prefix(size, percent)
        return pa.table({"row": row[keep], "size": size[keep].astype(np.int64), "shingle": entry[keep], "place": place[keep], "lone": lone[keep]})

    cut_up = documents.select(text_col).mapInArrow(cut, _TILE_SCHEMA)
    counted = cut_up.groupBy("tile").applyInArrow(count, _TILE_SCHEMA)
    return counted.groupBy("tile").applyInArrow(choose, "row long, size long, shingle long, place long, lone long")


def _needed(a: str, b: str, percent: int) -> Column:
    """The overlap that two rows of these sizes need to link."""
    return F.ceil(percent * (F.col(a) + F.col(b)) / (100 + percent))


def _first_product(left: DataFrame, right: DataFrame, percent: int, apart: Column | None = None) -> DataFrame:
    """Pairs of different rows that share shingles of the first block and may still link."""
    left, right = (side.select("shingle", *[F.col(c).alias(f"{c}_{n}") for c in side.columns if c != "shingle"]) for side, n in ((left, "a"), (right, "b")))
    needed = _needed("size_a", "size_b", percent)
    rest = F.least(*[F.col(f"size_{n}") - F.greatest(f"place_{n}", f"lone_{n}") for n in "ab"])
    fits = (F.col("row_a") != F.col("row_b")) & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")) & (rest >= needed)
    met = left.join(right, "shingle").where(fits if apart is None else fits & apart)
    pairs = met.groupBy("row_a", "row_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("overlap"), F.max("place_a").alias("last_a"), F.max("place_b").alias("last_b"))
    further = F.least(F.col("size_a") - F.col("last_a"), F.col("size_b") - F.col("last_b")) - 1
    pairs = pairs.where(F.col("overlap") + further >= needed)
    return pairs.select(F.greatest("row_a", "row_b").alias("a"), F.least("row_a", "row_b").alias("b")).distinct()


def _second_product(pairs: DataFrame, documents: DataFrame, sets: DataFrame, text_col: str, id_col: str, shingle: int, percent: int) -> DataFrame:
    """The pairs that link, by all their shingles."""
    pairs = stage(pairs, "shingle-pairs")
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            each = [pa.array(s) for s in shingle_sets(batch.column(1), shingle)]
            limits = np.concatenate([[0], np.cumsum([len(s) for s in each])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(limits), pa.concat_arrays([*each, pa.array([], pa.int64())]))], names=["row", "shingles"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    chosen = sets.join(wanted, "row", "left_semi").groupBy("row").agg(F.min(F.struct("id", "text_hash")).alias("one")).select("row", "one.*")
    text = F.col(text_col)
    texts = documents.select(F.col(id_col).alias("own_id"), text.alias("own_text"))
    texts = texts.join(chosen, F.col("own_id").eqNullSafe(F.col("id")) & (F.xxhash64("own_text") == F.col("text_hash"))).select("row", F.col("own_text").alias("text"))
    rows = stage(texts.mapInArrow(run, "row long, shingles array<bigint>").dropDuplicates(["row"]), "shingle-rows")
    a, b = (rows.select(F.col("row").alias(n), F.col("shingles").alias(f"in_{n}")) for n in "ab")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    linked = pairs.join(a, "a").join(b, "b").where(shared * (100 + percent) >= percent * (F.size("in_a") + F.size("in_b")))
    return stage(linked.select("a", "b"), "shingle-links")


def group_similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = LEAST_PERCENT, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """Group documents whose sets of shingles are linked, directly or through others.

    Two documents link when ``percent`` or more of all shingles in either one are
    in both. Returns the id, ``n_shingles``, the size of the set, and
    ``component_id``, the smallest id that links lead to, the document's own
    included. Null texts and texts without words have an empty set and link with
    nothing. Repeated rows fall into one group; a null id is never the smallest
    unless a group has no other; other columns are left out; an empty table gives
    no rows.
    """
    sets = stage(describe_sets(documents, id_col, text_col, shingle), "shingle-sets")
    rows, entries = sets.agg(F.count("row"), F.sum("size")).first()
    often = sets.select(F.inline("often")).groupBy("shingle").agg(F.sum("rows").alias("rows"))
    common = often.where(F.col("rows") > F.lit(rows / COMMON_ONE_IN)).select("shingle").toArrow()["shingle"].to_numpy()
    rare = rare_columns(documents, text_col, np.sort(common), max(1, -(-(entries or 0) // tile_shingles)), shingle, percent)
    rare = stage(rare, "rare-shingles")

    # The hub of a column is the row with the smallest share of shingles that only it has.
    hubs = rare.groupBy("shingle").agg(F.min(F.struct((F.col("lone") / F.col("size")).alias("share"), "row", "size", "place", "lone")).alias("hub"), F.count(F.lit(1)).alias("rows"))
    hubs = stage(hubs.where("rows > 1").select("shingle", "hub.row", "hub.size", "hub.place", "hub.lone"), "shingle-hubs")
    second = lambda pairs: _second_product(pairs, documents, sets, text_col, id_col, shingle, percent)
    links = second(_first_product(rare, hubs, percent))
    roots = connect(links)

    # Columns whose rows are still apart: all of them are compared with those that aren't with the hub.
    placed = rare.join(hubs.select("shingle", F.col("row").alias("hub")), "shingle").join(roots.withColumnRenamed("root", "group"), F.col("row") == F.col("node"), "left").drop("node")
    placed = stage(placed.withColumn("group", F.coalesce("group", "row")), "rare-shingles-placed")
    of_hub = placed.where(F.col("row") == F.col("hub")).select("shingle", F.col("group").alias("hub_group"))
    outside = placed.join(of_hub, "shingle").where(F.col("group") != F.col("hub_group")).drop("hub_group")
    rest = placed.where(F.col("row") != F.col("hub"))
    links = links.unionAll(second(_first_product(outside, rest, percent, apart=F.col("group_a") != F.col("group_b"))))

    roots = connect(links)
    classes = sets.where("row is not null").groupBy("row").agg(F.min("id").alias("first"))
    rooted = stage(classes.join(roots, F.col("row") == F.col("node"), "left").select("row", "first", F.coalesce("root", "row").alias("root")), "shingle-roots")
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select(F.col("row").alias("of_row"), "component_id")
    found = sets.join(groups, F.col("row") == F.col("of_row"), "left")
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("row").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
