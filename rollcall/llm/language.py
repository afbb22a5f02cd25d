"""Language identification word by word, with a linear-chain conditional random field.

Each word gets a score for each language from its hashed affixes and letter
n-grams and from a lexicon of whole words; learned transitions tie neighbours
together, so that text which switches between languages is labelled in runs.
Forward-backward gives the probability of each language at each word. A
document's language is the one with most words by these probabilities.

Chains are runs of at most ``CHAIN`` words of one document, and together they
cover all of it.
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
from rollcall.llm.words import buffers, hashes, split_words

CHAIN = 64
BITS = 16
SIZES = (2, 3, 4)
_MARKS = "0123456789.,;:!?\"'()[]{}<>|#*$%&@/\\=+~_-"


class LanguageModel(NamedTuple):
    """``weights`` of each hashed feature and ``transitions`` from row to column, for the languages in ``names``.

    Without any known language, the only name is None.
    """

    names: tuple[str | None, ...]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word in a row, and each word's limits.

    N-grams of the word between blanks; those with a blank are its affixes. The
    last feature is the whole word, its place in the lexicon.
    """
    plain = pc.utf8_trim(pc.utf8_lower(words), _MARKS)
    data, limits = buffers(pc.binary_join_element_wise(" ", plain, " ", ""))
    left = np.repeat(limits[1:], np.diff(limits)) - np.arange(len(data))
    wide, columns = np.append(data, np.zeros(max(SIZES), dtype=np.uint8)).astype(np.uint32), []
    for size in SIZES:
        key = np.full(len(data), size * 0x01000193, dtype=np.uint32)
        for k in range(size):
            key = (key ^ wide[k : k + len(data)]) * np.uint32(0x01000193)
        key = (key * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype(np.int64) + 1
        columns.append(np.where(left >= size, key, 0))
    # The last place of each word, its closing blank, starts no n-gram: it holds the whole word.
    columns[0][limits[1:] - 1] = (hashes(plain) >> np.uint64(64 - BITS)).astype(np.int64) + 1 + (1 << BITS)
    return np.stack(columns, axis=1), limits


def word_scores(weights: np.ndarray, words: pa.Array) -> np.ndarray:
    """Per word and language, the mean weight of its features."""
    features, limits = word_features(words)
    if not len(words):
        return np.zeros((0, weights.shape[1]))
    columns = np.ascontiguousarray(weights.T)
    score = np.stack([np.add.reduceat(column[features].sum(axis=1), limits[:-1]) for column in columns], axis=1)
    return score / np.sqrt(np.diff(limits))[:, None]


def marginals(scores: np.ndarray, transitions: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains side by side.

    ``scores`` is chain by place by language; chain ``i`` ends after ``sizes[i]``
    places, and what lies beyond has no influence. Returns the probability of
    each language at each place, and how often each language is expected to
    follow each other one in all chains.
    """
    chains, length, languages = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        step = forward[:, t - 1] @ move * local[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (backward[:, t + 1] * local[:, t + 1]) @ move.T
        backward[:, t] = np.where((t + 1 < sizes)[:, None], step / step.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    inside = np.arange(1, length) < sizes[:, None]
    left, right = forward[:, :-1][inside], (local * backward)[:, 1:][inside]
    return both, move * ((left / (left @ move * right).sum(axis=1, keepdims=True)).T @ right)


def fit(texts: pa.Array, languages: list[str], passes: int = 2, batch: int = 256, seed: int = 7, least_steps: int = 40) -> LanguageModel:
    """Train on texts of known language, in ``least_steps`` batches or more.

    Each text is cut into runs of half a chain, the last as short as it comes. A
    chain joins two runs from different places, often in different languages, so
    that transitions are learned from text that switches.
    """
    words = split_words(texts)
    names = tuple(sorted({x for x, size in zip(languages, np.diff(words.limits)) if size}))
    size = 1 + (2 << BITS)
    if len(names) < 2:
        return LanguageModel(names or (None,), np.zeros((size, 1), dtype=np.float32), np.zeros((1, 1)))
    features, limits = word_features(words.vocabulary)
    half = CHAIN // 2
    runs = [(a, min(half, end - a), names.index(x)) for x, start, end in zip(languages, words.limits[:-1].tolist(), words.limits[1:].tolist()) for a in range(start, end, half)]
    starts, lengths, owner = np.array(runs).T
    random = np.random.default_rng(seed)
    weights, transitions = np.zeros((size, len(names))), np.zeros((len(names),) * 2)
    seen, moved = np.full(weights.shape, 1e-2), np.full(transitions.shape, 1.0)
    share = 1 / np.maximum(1, np.bincount(owner, minlength=len(names)))[owner]
    for _ in range(max(least_steps, passes * (len(starts) // (2 * batch)))):
        pick = random.choice(len(starts), size=(batch, 2), p=share / share.sum())
        first, sizes = lengths[pick[:, :1]], lengths[pick].sum(axis=1)
        at = np.arange(CHAIN)
        inside, second = at < sizes[:, None], (at >= first).astype(np.int64)  # the second run follows the first at once
        run = np.take_along_axis(pick, second, axis=1)
        code = words.codes[np.where(inside, starts[run] + at - second * first, starts[run])]
        truth = owner[run]
        used, place = np.unique(code, return_inverse=True)
        count = np.diff(limits)[used]
        rows = features[np.repeat(limits[used] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        cut = np.concatenate([[0], np.cumsum(count)[:-1]])
        scale = np.sqrt(count)[:, None]
        score = np.add.reduceat(weights[rows].sum(axis=1), cut) / scale
        each, pairs = marginals(score[place.reshape(code.shape)], transitions, sizes)
        miss = (each - np.eye(len(names))[truth]) * inside[:, :, None]
        slope = np.stack([np.bincount(place.ravel(), miss[:, :, k].ravel(), len(used)) for k in range(len(names))], axis=1) / scale / batch
        slope = np.repeat(np.repeat(slope, count, axis=0), rows.shape[1], axis=0)
        touched, back = np.unique(rows.ravel(), return_inverse=True)
        change = np.stack([np.bincount(back, slope[:, k], len(touched)) for k in range(len(names))], axis=1)
        seen[touched] += change**2  # AdaGrad
        weights[touched] -= 0.3 * change / np.sqrt(seen[touched])
        weights[0] = 0
        actual = np.bincount((truth[:, :-1] * len(names) + truth[:, 1:])[inside[:, 1:]], minlength=len(names) ** 2).reshape(transitions.shape)
        change = (pairs - actual) / batch + 1e-3 * transitions
        moved += change**2
        transitions -= 0.5 * change / np.sqrt(moved)
    return LanguageModel(names, weights.astype(np.float32), transitions)


def word_languages(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each language at each word that has a letter, and each text's limits in such words."""
    words = split_words(texts)
    lettered = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(zero_copy_only=False)[words.codes]
    limits = np.concatenate([[0], np.cumsum(lettered)])[words.limits]
    score = word_scores(model.weights, words.vocabulary)[words.codes[lettered]]
    size = np.diff(limits)
    chains = -(-size // CHAIN)
    first = np.concatenate([[0], np.cumsum(chains)])
    place = np.arange(limits[-1]) + np.repeat(first[:-1] * CHAIN - limits[:-1], size)
    table = np.zeros((first[-1] * CHAIN, len(model.names)))
    table[place] = score
    if not len(table):
        return table, limits
    sizes = np.minimum(CHAIN, np.repeat(size + first[:-1] * CHAIN, chains) - np.arange(first[-1]) * CHAIN)
    each, _ = marginals(table.reshape(-1, CHAIN, len(model.names)), model.transitions, sizes)
    return each.reshape(table.shape)[place], limits


def train_language_model(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most_rows: int = 1200) -> LanguageModel:
    """Fit on at most ``most_rows`` documents of known language.

    Each language gets an equal share of them, or all its documents where it has
    fewer; a hash of id and text chooses. Every language is in the sample, unless
    there are more than ``most_rows``: then the most frequent ones are.
    """
    known = documents.where((F.col(lang_col) != "und") & F.col(text_col).rlike(r"\pL")).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col, F.lit("language")).alias("order"))
    counts = known.groupBy("lang").agg(F.count("*").alias("n"), F.min("order").alias("first")).orderBy(F.desc("n"), "lang").limit(most_rows).collect()
    left, shares = most_rows, []
    for i, row in enumerate(reversed(counts)):  # what small languages leave over goes to larger ones
        share = min(row["n"], left // (len(counts) - i))
        left -= share
        shares.append((row["lang"], row["first"], 0.0 if share == row["n"] else row["n"] / share))
    spread = documents.sparkSession.createDataFrame(shares, "lang string, first long, spread double")
    # The hash as a number from 0 to 1, stretched the more, the fewer of a language's documents are wanted; one of each comes first.
    rank = F.when(F.col("order") == F.col("first"), 0.0).otherwise((F.col("order") / 2.0**64 + 0.5) * F.col("spread"))
    # A rank up to 1 is what the shares call for. A little more is let through, so that chance leaves no gap, and the rest never leaves its task.
    near = known.join(F.broadcast(spread), "lang").withColumn("rank", rank).where("rank <= 1.25")  # most_rows languages at most
    sample = near.orderBy("rank", "order").limit(most_rows).select("text", "lang").toArrow()
    return fit(sample.column(0).cast(pa.string()).combine_chunks() if sample.num_rows else pa.array([], pa.string()), sample.column(1).to_pylist())


def identify_language(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """The main language of each document.

    Returns the id and the columns named in ``carry``, ``lang_pred`` and
    ``score``, the mean probability of that language over the words. A text that
    is null or has no letter is ``und`` with score 0. If the model knows no
    language, other texts have a null language, also with score 0. Repeated rows
    are judged alike; an empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    held = [id_col, *carry]
    sent = held if text_col in held else [*held, text_col]  # a carried text is sent once
    at = sent.index(text_col)
    fields = [T.StructField(f"held_{i}", documents.schema[c].dataType) for i, c in enumerate(held)]
    out = T.StructType([*fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.names, "und"], dtype=object)
        for batch in slices(batches, at, 1 << 20):
            each, limits = word_languages(model, batch.column(at))
            total = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, axis=0)])
            share = (total[limits[1:]] - total[limits[:-1]]) / np.maximum(np.diff(limits), 1)[:, None]
            best = np.where(np.diff(limits) > 0, share.argmax(axis=1), len(model.names))
            score = np.where((np.diff(limits) > 0) & (model.names[0] is not None), share.max(axis=1), 0).clip(0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(held)], pa.array(names[best], pa.string()), pa.array(score)], names=out.fieldNames())

    columns = [F.col(c).alias(f"held_{i}") for i, c in enumerate(sent)]
    found = documents.select(*columns).mapInArrow(identify, out)
    return found.withColumnsRenamed({f"held_{i}": c for i, c in enumerate(held)})
