"""Words of Arrow text columns as numbers, for vectorized feature extraction."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_AS_IS = np.arange(256, dtype=np.uint8)
BLANK = _AS_IS.copy()
BLANK[9:14] = 32


class Words(NamedTuple):
    """Text ``i`` has the words ``vocabulary[codes[limits[i]:limits[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    limits: np.ndarray


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and where each text begins and ends."""
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int32)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[limits[0] : limits[-1]], (limits - limits[0]).astype(np.int64)


def split_words(texts: pa.Array) -> Words:
    """Words are what stands between spaces, tabs and line ends; a null text has none."""
    data, limits = buffers(pc.fill_null(texts, ""))
    plain = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(limits.astype(np.int32)), pa.py_buffer(BLANK[data])])
    lists = pc.split_pattern(plain, " ")
    coded = lists.flatten().dictionary_encode()
    codes, ends = coded.indices.to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy())
    word = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    return Words(coded.dictionary, codes[word], np.concatenate([[0], np.cumsum(word)])[np.concatenate([[0], ends])])


def sums(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between limits; an empty stretch sums to 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[limits[1:]] - total[limits[:-1]]


def hashes(strings: pa.Array) -> np.ndarray:
    """64-bit hashes that are the same on every machine."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False) if len(strings) else np.zeros(0, dtype=np.uint64)
