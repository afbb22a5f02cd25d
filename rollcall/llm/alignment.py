"""Alignment of the tokens that two tokenizers give for the same texts.

Both tokenizers cover the same bytes, a space and the text. Wherever both end a
token at the same byte, a group of aligned tokens ends. Tokens whose bytes
overlap are linked, and links are counted over the whole corpus.

Neither tokenizer has a token that goes on past a space between two words, so
the corpus is aligned piece by piece, a space and a word at a time, and equal
pieces of a batch are aligned once. All steps on tokens are Arrow's: lists are
flattened with the index of their piece, running sums give the byte at which
each token ends in its piece, a hash join on piece and end byte matches the two
sides, and grouped tables count links. Spark adds up the counts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.shipping import ship_package, slices, stage
from rollcall.llm.words import buffers

SLICE_BYTES = 2 << 20
# Counts that one pass over the texts looks up, of 17 bytes each.
PASS_PAIRS = 4_000_000
# How byte-level BPE splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PLAIN = re.compile("[ -~À-ÿ]*").fullmatch


class Tokenizers(NamedTuple):
    """A byte-level BPE tokenizer as JSON text, and a SentencePiece model that puts a space before each text."""

    a: str
    b: bytes


def read_tokenizers(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> Tokenizers:
    """Read both files from ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, a), encoding="utf-8") as first, open(os.path.join(folder, b), "rb") as second:
        return Tokenizers(first.read(), second.read())


@lru_cache(maxsize=1)
def _loaded(tokenizers: Tokenizers):
    """Both tokenizers of this Python worker, and the bytes of each of their tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import sentencepiece
    import tiktoken
    from tokenizers import Tokenizer

    @cache
    def full() -> Tokenizer:  # large, and of use only to pieces that the quick encoder leaves out
        tokenizer = Tokenizer.from_str(tokenizers.a)
        tokenizer.encode_special_tokens = True
        return tokenizer

    b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.b)
    # Byte-level vocabularies write the bytes that are no visible Latin-1 character as characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in visible} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in visible)}
    definition = json.loads(tokenizers.a)
    added = {token["id"]: token["content"] for token in definition["added_tokens"]}
    vocabulary = definition["model"]["vocab"] | {content: i for i, content in added.items()}
    a_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        a_bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    b_bytes = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in range(b.get_piece_size()))]
    quick = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks={t: i for i, t in enumerate(a_bytes) if i not in added}, special_tokens={})

    def encode_a(texts: list[str]) -> list[list[int]]:
        # Both libraries give the same ids; the quick one splits plain pieces, about which no version of Unicode differs.
        ids = [quick.encode_ordinary(t) if _PLAIN(t) else None for t in texts]
        rest = [i for i, found in enumerate(ids) if found is None]
        if rest:
            for i, found in zip(rest, full().encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
                ids[i] = found.ids
        return ids

    return encode_a, b, pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of a space and each text, and each text's limits in pieces; a null or empty text has none.

    Cuts are made before single spaces between characters that are surely no
    white space: letters of ASCII or of two bytes, digits and ASCII signs.
    """
    data, limits = buffers(pc.binary_join_element_wise(pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", " "), pc.fill_null(texts, ""), ""))
    wide = np.concatenate([[0, 0], data, [0]]).astype(np.int16)
    plain = (wide > 32) & (wide < 127)
    two = (wide >= 0xC3) & (wide < 0xE0)  # first byte of a character of two bytes that is never white space
    ends = plain[1:-2] | (two[:-3] & (wide[1:-2] >= 0x80))
    cut = (data == 32) & ends & (plain | two)[3:]
    cut[limits[:-1][np.diff(limits) > 0]] = True
    starts = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(starts, limits)


class Aligned(NamedTuple):
    """Per piece whether both sides gave its bytes, its numbers of tokens and groups and its groups as text; and a table of links (piece, a, b)."""

    sound: np.ndarray
    counts: dict[str, np.ndarray]
    groups: pa.Array
    links: pa.Table


def _side(lists: pa.ListArray, token_bytes: pa.Array, name: str) -> pa.Table:
    """One row for each token: its piece, the byte of the piece where it ends, its id and its place in the table."""
    ids, piece = lists.flatten(), pc.list_parent_indices(lists)
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(token_bytes.take(ids)), pa.int64()))
    before = np.concatenate([[0], ends.to_numpy()])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    return pa.table({"piece": piece, "end": pc.subtract(ends, pa.array(before).take(piece)), name: ids, f"{name}_at": pa.array(np.arange(len(ids)))})


def align(pieces: pa.Array, tokenizers: Tokenizers) -> Aligned:
    """Tokenize different pieces with both tokenizers and align them."""
    encode_a, b, a_bytes, b_bytes = _loaded(tokenizers)
    texts = pieces.to_pylist()
    lists = [
        pa.array(encode_a(texts), pa.list_(pa.int32())),
        pa.array(b.encode([t[1:] for t in texts], num_threads=1), pa.list_(pa.int32())),
    ]
    sound = pa.array(np.ones(len(pieces), dtype=bool))
    for ids, token_bytes in zip(lists, (a_bytes, b_bytes)):
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.flatten())), b"")
        sound = pc.and_(sound, pc.equal(joined, pieces.cast(pa.binary())))
    lists = [pc.if_else(sound, ids, pa.scalar([], ids.type)) for ids in lists]
    left, right = _side(lists[0], a_bytes, "a"), _side(lists[1], b_bytes, "b")
    # Between two neighbouring ends of either side lies one token of each: the next that ends.
    ends = left.join(right, ["piece", "end"], join_type="full outer", use_threads=False).sort_by([("piece", "ascending"), ("end", "ascending")])
    both = pc.and_(ends["a"].is_valid(), ends["b"].is_valid())
    links = pa.table({"piece": ends["piece"], "a": pc.fill_null_backward(ends["a"]), "b": pc.fill_null_backward(ends["b"])})
    closing = ends.filter(both)
    sides = []
    for table, name in ((left, "a"), (right, "b")):
        limits = np.concatenate([[0], closing[f"{name}_at"].to_numpy() + 1]).astype(np.int32)
        sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(limits), pc.cast(table[name].combine_chunks(), pa.string())), ","))
    per_piece = lambda column: np.bincount(column.to_numpy(), minlength=len(pieces))
    n_groups = per_piece(closing["piece"])
    limits = np.concatenate([[0], np.cumsum(n_groups)]).astype(np.int32)
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(limits), pc.binary_join_element_wise(*sides, "|")), ";")
    counts = {"n_a": per_piece(left["piece"]), "n_b": per_piece(right["piece"]), "n_groups": n_groups, "n_links": per_piece(links["piece"])}
    return Aligned(sound.to_numpy(zero_copy_only=False), counts, groups, links)


def align_texts(texts: pa.Array, tokenizers: Tokenizers) -> tuple[np.ndarray, np.ndarray, Aligned]:
    """Align each different piece of the texts once.

    Text ``i`` has the pieces ``codes[limits[i]:limits[i + 1]]``; a text that one
    of the tokenizers doesn't restore has none.
    """
    pieces, limits = cut_pieces(texts)
    coded = pieces.dictionary_encode()
    aligned, codes = align(coded.dictionary, tokenizers), coded.indices.to_numpy()
    broken = np.concatenate([[0], np.cumsum(~aligned.sound[codes])])[limits]
    whole = np.repeat(np.diff(broken) == 0, np.diff(limits))
    return codes[whole], np.concatenate([[0], np.cumsum(whole)])[limits], aligned


def _sums(values: np.ndarray, codes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Per text, the sum of its pieces' values."""
    total = np.concatenate([[0], np.cumsum(values[codes], dtype=np.int64)])
    return total[limits[1:]] - total[limits[:-1]]


def _pairs(links: pa.Table) -> np.ndarray:
    """Each link's pair of ids as one number, with the second id in its upper half."""
    return (links["b"].to_numpy().astype(np.int64) << 32) + links["a"].to_numpy()


def count_links(documents: DataFrame, tokenizers: Tokenizers, text_col: str = "text") -> DataFrame:
    """How often each ``pair`` of ids is linked in all documents (``count``), and whether no pair with the same second id is linked more often (``best``)."""
    ship_package(documents.sparkSession)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, SLICE_BYTES):
            codes, _, aligned = align_texts(batch.column(0), tokenizers)
            often = np.bincount(codes, minlength=len(aligned.sound))[aligned.links["piece"].to_numpy()]
            links = pa.table({"pair": _pairs(aligned.links), "count": often}).filter(pc.field("count") > 0)
            yield from links.group_by("pair", use_threads=False).aggregate([("count", "sum")]).rename_columns(["pair", "count"]).combine_chunks().to_batches()

    counts = documents.select(text_col).mapInArrow(partial, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))
    counts = stage(counts.withColumn("b", F.shiftright("pair", 32)), "link-counts")
    return counts.join(counts.groupBy("b").agg(F.max("count").alias("most")), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


_NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _look_up(rows: DataFrame, counts: DataFrame, tokenizers: Tokenizers, first: bool, last: bool) -> DataFrame:
    """Add what the texts' links find in ``counts``; the first pass also fills in the results that need no counts, and the last returns no texts."""
    known = counts.toArrow().combine_chunks().sort_by("pair")
    table = rows.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in known.column_names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = table.value
        for batch in slices(batches, 1, SLICE_BYTES):
            codes, limits, aligned = align_texts(batch.column(1), tokenizers)
            wanted, values = _pairs(aligned.links), dict(aligned.counts) if first else {}
            at = np.minimum(np.searchsorted(pairs, wanted), max(0, len(pairs) - 1))
            found = pairs[at] == wanted if len(pairs) else np.zeros(len(at), dtype=bool)
            ends = np.searchsorted(aligned.links["piece"].to_numpy(), np.arange(1 + len(aligned.sound)))  # links come in order of their piece
            for name, column in (("n_best", best), ("count_sum", count)):
                each = np.where(found, column[at], 0) if len(pairs) else found
                values[name] = np.diff(np.concatenate([[0], np.cumsum(each, dtype=np.int64)])[ends])
            columns = {name: batch.column(name) for name in batch.schema.names}
            if last:
                columns["text"] = pa.nulls(batch.num_rows, pa.string())
            for name, each in values.items():
                columns[name] = pa.array(batch.column(name).to_numpy() + _sums(each, codes, limits))
            if first:
                groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), aligned.groups.take(pa.array(codes))), ";")
                columns["groups_sha256"] = pa.array([sha256(t.as_buffer()).hexdigest() if size else "" for t, size in zip(groups, np.diff(limits).tolist())], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return rows.mapInArrow(run, rows.schema)


def align_documents(documents: DataFrame, tokenizers: Tokenizers | None = None, id_col: str = "doc_id", text_col: str = "text", pass_pairs: int = PASS_PAIRS) -> DataFrame:
    """Align both tokenizers' tokens in each document.

    Returns the id; the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups``
    and ``n_links``; ``n_best``, the links whose pair of ids is linked most often
    of all pairs with that second id, ties included; ``count_sum``, the sum of
    all links' counts over the corpus; and ``groups_sha256``, a digest of the
    groups as text such as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty,
    or that one of the tokenizers doesn't restore, has no tokens: its numbers are
    0 and its digest is empty. Repeated rows give repeated rows; other columns
    are left out; an empty table gives no rows.

    Texts are aligned twice, to count links and to look the counts up: that
    takes less memory and storage than to keep all alignments. Counts are looked
    up ``pass_pairs`` pairs at a time, in as many passes as that takes, so no
    machine holds more of them at once.
    """
    tokenizers = tokenizers or read_tokenizers()
    counts = stage(count_links(documents, tokenizers, text_col), "link-counts")
    passes = max(1, -(-counts.count() // pass_pairs))
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.lit(0).cast("long").alias(c) for c in _NUMBERS], F.lit("").alias("groups_sha256"))
    for number in range(passes):  # a hash deals the pairs to passes in nearly equal shares
        rows = _look_up(rows, counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == number), tokenizers, first=number == 0, last=number == passes - 1)
        if number < passes - 1:
            rows = stage(rows, "aligned-texts")
    return rows.drop("text").withColumnRenamed("id", id_col)
