"""Document quality: plain base rules, then a learned classifier.

The classifier is a logistic regression over hashed word and character
n-grams, trained on labelled documents and calibrated on labelled documents
that it has not seen, so that a fixed threshold keeps its meaning when it is
trained again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.shipping import ship_package, slices
from rollcall.llm.words import Words, buffers, hashes, split_words, sums

BITS = 18
WINDOW = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)


class QualityModel(NamedTuple):
    """A document's score is the logistic function of ``slope * (bias + mean weight of its n-grams) + shift``."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def ngrams(texts: pa.Array, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For word unigrams, word bigrams and runs of four bytes: hashed features of all texts in a row, and each text's limits."""
    fold = lambda h: ((h * _ODD) >> np.uint64(64 - BITS)).astype(np.int32)
    word = hashes(words.vocabulary)[words.codes]
    yield fold(word), words.limits
    # A word said twice in a row is one bigram, whatever the word.
    pairs = np.where(word[:-1] == word[1:], _ODD, word[:-1] * np.uint64(3) + word[1:]) if len(word) else word
    yield fold(pairs), np.minimum(np.stack([words.limits[:-1], np.maximum(words.limits[1:] - 1, words.limits[:-1])]), len(pairs))
    data, limits = buffers(pc.fill_null(texts, ""))
    data = data.astype(np.uint32)
    runs = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]
    runs = (runs * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype(np.int32)
    yield runs, np.minimum(np.stack([limits[:-1], np.maximum(limits[1:] - 3, limits[:-1])]), len(runs))


def _spans(limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (limits[:-1], limits[1:]) if limits.ndim == 1 else (limits[0], limits[1])


def margins(weights: np.ndarray, texts: pa.Array, words: Words) -> np.ndarray:
    """Per text, the mean weight of each kind of n-gram, summed."""
    out = np.zeros(len(texts))
    for features, limits in ngrams(texts, words):
        start, end = _spans(limits)
        total = np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])
        out += (total[end] - total[start]) / np.maximum(end - start, 1)
    return out


def fit(texts: pa.Array, good: np.ndarray, rounds: int = 80, held_back: int = 4) -> QualityModel:
    """Train on labelled texts; every ``held_back``-th text only calibrates."""
    if not len(texts) or good.min() == good.max():  # nothing to tell apart
        return QualityModel(np.zeros(1 << BITS, dtype=np.float32), 0.0, 0.0, 4.0 if not len(texts) or good.min() else -4.0)
    documents, features, values = [], [], []
    for first in range(0, len(texts), 100):  # few at a time, as most n-grams of a text repeat
        part = texts.slice(first, 100)
        for found, limits in ngrams(part, split_words(part)):
            start, end = _spans(limits)
            size = end - start
            place = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            key, count = np.unique(np.repeat(np.arange(len(part)), size) << BITS | found[place], return_counts=True)
            documents.append((first + (key >> BITS)).astype(np.int32))
            features.append((key & ((1 << BITS) - 1)).astype(np.int32))
            values.append((count / size[key >> BITS]).astype(np.float32))
    document, feature, value = map(np.concatenate, (documents, features, values))
    train = ~hold_back(good, held_back)
    share = np.where(good == 1, 0.5 / max(1, (good[train] == 1).sum()), 0.5 / max(1, (good[train] == 0).sum())) * train
    weights, bias, first, second = np.zeros(1 << BITS), 0.0, np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for n in range(1, rounds + 1):  # Adam on the class-balanced log loss
        margin = bias + np.bincount(document, weights[feature] * value, len(texts))
        miss = (1 / (1 + np.exp(-margin)) - good) * share
        slope = np.append(np.bincount(feature, miss[document] * value, 1 << BITS) + 1e-7 * weights, miss.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        step = 0.5 * first / (1 - 0.9**n) / (np.sqrt(second / (1 - 0.99**n)) + 1e-6)
        weights, bias = weights - step[:-1], bias - step[-1]
    margin = bias + np.bincount(document, weights[feature] * value, len(texts))
    slope, shift = calibrate(margin[~train], good[~train])
    return QualityModel(weights.astype(np.float32), bias, slope, shift)


def hold_back(labels: np.ndarray, every: int) -> np.ndarray:
    """Marks every ``every``-th row of each label."""
    held = np.zeros(len(labels), dtype=bool)
    for label in (0, 1):
        held[np.flatnonzero(labels == label)[::every]] = True
    return held


def calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities, with labels drawn in a little as Platt proposed."""
    yes, no = (label == 1).sum(), (label == 0).sum()
    target = np.where(label == 1, (yes + 1) / (yes + 2), 1 / (no + 2))
    scale = max(float(np.abs(margin).mean()), 1e-9) if len(margin) else 1.0
    x = np.stack([margin / scale, np.ones(len(margin))], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (curve - [1, 0]))
        curve = curve - np.clip(change, -2, 2)
    return float(curve[0] / scale), float(curve[1])


def base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """What the base rules look at, for each text."""
    filled = pc.fill_null(texts, "")
    blanks = pc.count_substring_regex(filled, r"[\x20\x09-\x0D]").to_numpy()
    lines = pc.split_pattern(filled, "\n")
    coded = lines.flatten().dictionary_encode()
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    return {
        "n_words": np.diff(words.limits),
        "word_chars": pc.utf8_length(filled).to_numpy() - blanks,
        "n_symbols": pc.count_substring_regex(filled, r"[#*$%&|<>]").to_numpy().astype(np.int64),
        "n_dup_lines": _repeats(coded.indices.to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(lines).to_numpy())]), worded),
        "n_repeat_words": repeated_words(words),
    }


def _repeats(codes: np.ndarray, limits: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Per text, how many codes equal an earlier one of the text."""
    document = np.repeat(np.arange(len(limits) - 1), np.diff(limits))
    use = counted[codes]
    key = document[use] * (len(counted) + 1) + codes[use]
    different = np.unique(key) // (len(counted) + 1)
    return np.bincount(document[use], minlength=len(limits) - 1) - np.bincount(different, minlength=len(limits) - 1)


def repeated_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """Per text, the words within windows that occur twice or more in it."""
    n, document = len(words.codes), np.repeat(np.arange(len(words.limits) - 1), np.diff(words.limits))
    inside = np.zeros(n + 1, dtype=np.int64)
    if n >= window:
        mixed = (hashes(words.vocabulary) | np.uint64(1))[words.codes]
        key = np.zeros(n - window + 1, dtype=np.uint64)
        for k in range(window):
            key = key * np.uint64(0xD6E8FEB86659FD93) + mixed[k : n - window + 1 + k]
        whole = np.flatnonzero(document[: n - window + 1] == document[window - 1 :])
        key = key[whole] ^ document[whole].astype(np.uint64) * _ODD
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = whole[order[np.append(same, False) | np.append(False, same)]] if len(key) else whole
        np.add.at(inside, again, 1)
        np.add.at(inside, again + window, -1)
    return sums((np.cumsum(inside)[:n] > 0).astype(np.int64), words.limits).astype(np.int64)


def train_quality_model(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_rows: int = 2500) -> QualityModel:
    """Fit on at most ``most_rows`` labelled documents, chosen by a hash of their id."""
    order = F.xxhash64(F.col(id_col), F.lit("quality"))
    chosen = labels.select(id_col, label_col).dropna().dropDuplicates([id_col]).orderBy(order, id_col).limit(most_rows)
    rows = documents.select(id_col, text_col).dropna().join(F.broadcast(chosen), id_col)  # most_rows ids at most
    sample = rows.orderBy(order, id_col, text_col).limit(most_rows).select(text_col, label_col).toArrow()
    return fit(sample.column(0).cast(pa.string()).combine_chunks() if sample.num_rows else pa.array([], pa.string()), sample.column(1).to_numpy())


def judge_quality(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5, carry: tuple[str, ...] = ()) -> DataFrame:
    """Judge every document by the base rules and the model.

    Returns the id and the columns named in ``carry``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 20 words, or over 30 % of them in repeated windows),
    ``score`` (probability of good quality) and ``kept``: not failed, and a
    score of ``threshold`` at least. A null or empty text has no words, so it
    fails. Repeated rows are judged alike; an empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    held = [id_col, *carry]
    sent = held if text_col in held else [*held, text_col]  # a carried text is sent once
    at = sent.index(text_col)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    names = [*(f"held_{i}" for i in range(len(held))), *counts, "base_failed", "score", "kept"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            texts = batch.column(at)
            words = split_words(texts)
            found = base_counts(texts, words)
            failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
            score = 1 / (1 + np.exp(-np.clip(model.slope * (model.bias + margins(model.weights, texts, words)) + model.shift, -50, 50)))
            columns = [*batch.columns[: len(held)], *(pa.array(found[c], pa.int64()) for c in counts), pa.array(failed), pa.array(score), pa.array(~failed & (score >= threshold))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = [T.StructField(names[i], documents.schema[c].dataType) for i, c in enumerate(held)]
    fields += [T.StructField(c, T.LongType()) for c in counts]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("score", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    columns = [F.col(c).alias(f"held_{i}") for i, c in enumerate(sent)]
    judged = documents.select(*columns).mapInArrow(judge, T.StructType(fields))
    return judged.withColumnsRenamed({f"held_{i}": c for i, c in enumerate(held)})
