"""Cost-balanced packing of documents into training sequences.

A document of ``n`` tokens costs about ``n + n**2 / quadratic_at`` in a
transformer: a linear part, and attention within the document. Documents are
packed in groups of ``group_sequences`` full sequences. Within a group, pieces
go in descending order of cost to the sequence that has cost least so far and
still has room; where none has room, the piece is cut and fills what is left.
So sequences cost about the same to train on, and only the last group of a
partition can hold padding.

Each partition packs what it reads: nothing is shuffled, memory holds one
group, and a repeated task gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rollcall.llm.shipping import ship_package, slices
from rollcall.llm.tokens import id_bytes, loaded, tokenizer_json


def assign(sizes: np.ndarray, capacity: int, quadratic_at: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given sizes; gives (document, start, length, sequence, offset) in order of document and start."""
    n = -(-int(sizes.sum()) // capacity)
    cost, room = np.zeros(n), np.full(n, capacity)
    placed, rest, full = [], [], 0
    for document, size in enumerate(sizes.tolist()):
        whole = size // capacity
        placed += [(document, k * capacity, capacity, full + k, 0) for k in range(whole)]
        full += whole
        if size % capacity:
            rest.append((size % capacity, document, whole * capacity))
    cost[:full], room[:full] = np.inf, 0
    for size, document, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        while size:
            fits = np.where(room >= size, cost, np.inf)
            to = int(fits.argmin())
            if not np.isfinite(fits[to]):  # no sequence has room for all of it: cut
                to = int(room.argmax())
            take = min(size, int(room[to]))
            placed.append((document, start, take, to, capacity - int(room[to])))
            room[to] -= take
            cost[to] += take + take**2 / quadratic_at
            start, size = start + take, size - take
    return sorted(placed)


def pack_documents(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = 1,
    capacity: int = 2048,
    quadratic_at: int = 8192,
    group_sequences: int = 256,
) -> DataFrame:
    """Tokenize ``documents`` and pack them into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file. Each text's ids are followed
    by ``end_id``; a null or empty text is that id alone. Returns one row per
    piece: the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place there, gapless from 0).
    Repeated rows and ids are separate documents; other columns are left out;
    an empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    definition = tokenizer_json(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, first = loaded(definition), TaskContext.get().partitionId() << 32
        names = [*out.fieldNames()]
        keys, ids, sizes, starts, totals = [], [], [], [], []

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            """Pack full groups; what is over begins the next one."""
            nonlocal keys, ids, sizes, starts, totals, first
            if not keys:
                return
            key, stream = pa.concat_arrays(keys), np.concatenate(ids)
            size, start, total = map(np.concatenate, (sizes, starts, totals))
            most = capacity * group_sequences
            while len(stream) >= most or last and len(stream):
                ends = np.cumsum(size)
                n = int(np.searchsorted(ends, min(most, len(stream)))) + 1  # documents that begin in this group
                here = size[:n].copy()
                here[-1] -= max(0, ends[n - 1] - most)
                document, begin, length, sequence, offset = np.array(assign(here, capacity, quadratic_at)).T
                columns = [
                    key.take(pa.array(document)), pa.array(start[document] + begin), pa.array(length), id_bytes(stream[: here.sum()], length),
                    pa.array(total[document]), pa.array(first + sequence), pa.array(offset),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                first += int(sequence.max()) + 1
                stream, cut = stream[here.sum() :], here[-1] < size[n - 1]
                start[n - 1] += here[-1]
                size[n - 1] -= here[-1]
                n -= bool(cut)
                key, size, start, total = key.slice(n), size[n:], start[n:], total[n:]
            keys, ids, sizes, starts, totals = [key], [stream], [size], [start], [total]

        for batch in slices(batches, 1):
            got, counts = coder.encode(batch.column(1), end_id)
            keys.append(batch.column(0))
            ids.append(got)
            sizes.append(counts)
            starts.append(np.zeros_like(counts))
            totals.append(counts.copy())
            yield from flush(False)
        yield from flush(True)

    out = T.StructType(
        [T.StructField(id_col, documents.schema[id_col].dataType), *(T.StructField(c, T.LongType()) for c in ("start", "length"))]
        + [T.StructField("ids", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("doc_tokens", "sequence_id", "offset"))]
    )
    return documents.select(id_col, text_col).mapInArrow(pack, out)
