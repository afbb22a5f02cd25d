"""Toxic language by compression distance.

Two zstandard dictionaries are trained, one on what toxic documents say more
often than ordinary ones, and one on the reverse. Each window of a text is
compressed with both; toxic language compresses better with the first. The
difference is calibrated on documents that neither dictionary has seen.

Words are compressed as fixed codes, one for the word and one for its first
letters. A word that no dictionary holds then costs the same in both, so the
difference comes from known words and stems alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.quality import calibrate, hold_back
from rollcall.llm.shipping import ship_package, slices
from rollcall.llm.words import hashes, split_words

STEM = 4
WINDOW = 32
_MARKS = ".,;:!?\"'()*#$%&|<>"
_SETTINGS = dict(window_log=17, hash_log=14, chain_log=14, search_log=1, min_match=5, strategy=1, write_content_size=0, write_checksum=0, write_dict_id=0)


class ToxicityModel(NamedTuple):
    """The contents of both dictionaries, and the curve from excess bytes a window to a probability."""

    toxic: bytes
    ordinary: bytes
    slope: float
    shift: float


def code_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit codes for each word, and each text's limits in words."""
    words = split_words(texts)
    plain = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _MARKS)
    stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, STEM), "", "~")
    return np.stack([hashes(plain), hashes(stems)], axis=1)[words.codes], words.limits


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None
    return zstandard.ZstdCompressor(compression_params=zstandard.ZstdCompressionParameters(**_SETTINGS), dict_data=dictionary)


def excess(model: ToxicityModel, texts: pa.Array, window: int = WINDOW) -> np.ndarray:
    """Per text, the bytes by which the ordinary dictionary's windows are longer, over the root of their number."""
    toxic, ordinary = _compressor(model.toxic).compress, _compressor(model.ordinary).compress
    codes, limits = code_words(texts)
    data, step = memoryview(np.ascontiguousarray(codes).view(np.uint8).ravel()), codes.shape[1] * 8
    out = np.zeros(len(texts))
    for i, (start, end) in enumerate(zip((limits[:-1] * step).tolist(), (limits[1:] * step).tolist())):
        total = 0
        for at in range(start, end, window * step):
            part = data[at : min(at + window * step, end)]
            total += len(ordinary(part)) - len(toxic(part))
        out[i] = total / max(1, (end - start) / step / window) ** 0.5
    return out


def _characteristic(codes: np.ndarray, limits: np.ndarray, toxic: np.ndarray, least: float) -> tuple[bytes, bytes]:
    """Codes that significantly more toxic, or ordinary, texts hold; texts whose smallest hash of two neighbouring words is the same count once, as copies do."""
    size = np.diff(limits)
    pairs = (codes[:-1, 0] * np.uint64(3) + codes[1:, 0]) * np.uint64(0x9E3779B97F4A7C15) if len(codes) else codes[:, 0]
    group = np.array([pairs[a : b - 1].min() if b > a + 1 else 0 for a, b in zip(limits, limits[1:])], dtype=np.uint64)
    seen = []
    for label in (1, 0):
        use = np.repeat(toxic == label, size)
        pairs = pd.DataFrame({"code": codes[use].ravel(), "group": np.repeat(np.repeat(group, size)[use], codes.shape[1])}).drop_duplicates()
        seen.append((pairs["code"].value_counts(), max(1, len(np.unique(group[toxic == label])))))
    counts = pd.concat([seen[0][0], seen[1][0]], axis=1, keys=["toxic", "ordinary"]).fillna(0).sort_index()
    a, b = counts["toxic"] / seen[0][1], counts["ordinary"] / seen[1][1]
    share = (counts["toxic"] + counts["ordinary"]) / (seen[0][1] + seen[1][1])
    lead = (a - b) / np.sqrt(share * (1 - share) * (1 / seen[0][1] + 1 / seen[1][1]) + 1e-12)
    order = lead.sort_values(kind="stable")
    return order.index[order > least].to_numpy(np.uint64).tobytes(), order.index[order < -least][::-1].to_numpy(np.uint64).tobytes()


def fit(texts: pa.Array, toxic: np.ndarray, share: float = 0.5, miss_cost: float = 4.0, held_back: int = 4) -> ToxicityModel:
    """Train both dictionaries; every ``held_back``-th text only calibrates.

    Of several levels of significance, the one that tells the held-back texts
    apart best decides what the dictionaries hold. ``share`` is the usual share
    of toxic texts, from which the texts given here may differ; a toxic text that
    is missed weighs as much as ``miss_cost`` ordinary ones that are marked.
    """
    if not len(texts) or toxic.min() == toxic.max():  # nothing to tell apart
        return ToxicityModel(b"", b"", 0.0, 4.0 if len(texts) and toxic.min() else -4.0)
    train = ~hold_back(toxic, held_back)
    codes, limits = code_words(texts.filter(pa.array(train)))
    rest, label = texts.filter(pa.array(~train)), toxic[~train]
    share = min(max(share, 1e-3), 1 - 1e-3)
    usual = np.log(miss_cost * share / (1 - share)) - np.log(max(1, (label == 1).sum()) / max(1, (label == 0).sum()))
    best, model = np.inf, None
    for least in (6.0, 5.0, 4.0, 3.0, 2.5):
        tried = ToxicityModel(*_characteristic(codes, limits, toxic[train], least), 1.0, 0.0)
        margin = excess(tried, rest)
        slope, shift = calibrate(margin, label)
        loss = np.logaddexp(0, np.where(label == 1, -1, 1) * (slope * margin + shift)).mean()
        if loss < best - 1e-3:
            best, model = loss, tried._replace(slope=slope, shift=shift + usual)
    return model


def train_toxicity_model(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_rows: int = 3000) -> ToxicityModel:
    """Fit on labelled documents: at most half of ``most_rows`` toxic ones and half ordinary ones, chosen by a hash of their id."""
    order = F.xxhash64(F.col(id_col), F.lit("toxicity"))
    known = labels.select(id_col, label_col).dropna().dropDuplicates([id_col])
    halves = [known.where(F.col(label_col) == label).orderBy(order, id_col).limit(most_rows // 2) for label in (1, 0)]
    rows = documents.select(id_col, text_col).dropna().join(F.broadcast(halves[0].unionAll(halves[1])), id_col)  # most_rows ids at most
    sample = rows.orderBy(order, id_col, text_col).limit(most_rows).select(text_col, label_col).toArrow()
    share = labels.agg(F.avg(F.col(label_col).cast("double"))).first()[0] or 0.0
    return fit(sample.column(0).cast(pa.string()).combine_chunks() if sample.num_rows else pa.array([], pa.string()), sample.column(1).to_numpy(), share)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each document is toxic.

    Returns the id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on). A null
    or empty text has no window and gets the score of no difference. Repeated
    rows are scored alike; other columns are left out; an empty table gives no
    rows.
    """
    ship_package(documents.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            scores = 1 / (1 + np.exp(-np.clip(model.slope * excess(model, batch.column(1)) + model.shift, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=out.fieldNames())

    out = T.StructType([T.StructField(id_col, documents.schema[id_col].dataType), T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return documents.select(id_col, text_col).mapInArrow(score, out)
