"""Exact token ids for columns of text, with a cache of words.

The BPE models read here work on one word at a time, so a text's ids are the
ids of its words in a row. Corpora repeat words far more than texts: each
worker encodes a word once and afterwards only looks it up.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MARK = "\x00"
_LOADED: dict[int, WordTokenizer] = {}


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; ``path`` defaults to ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def loaded(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept with its cache between tasks."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED[key] = WordTokenizer(definition)
    return _LOADED[key]


class WordTokenizer:
    """Encodes Arrow string columns with a tokenizer whose words never span white space."""

    def __init__(self, definition: str, cached_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.cached_words = cached_words
        # Lower-case letters need no normalizing or splitting: the model alone gives their ids, and its suffix their ends.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix:
            self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.simple = re.compile("[a-zß-öø-ÿ]+" if suffix else "(?!)").fullmatch
        self.mark = self._ids(_MARK)
        self.slots: dict[str, int] = {}
        self.starts, self.pool, self.uses = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int32)

    def _ids(self, text: str, tokenizer=None) -> np.ndarray:
        coded = (tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(coded.ids, dtype=np.uint32)

    def _forget(self) -> None:
        """Keep only the words that more than one batch has used."""
        kept = np.flatnonzero(self.uses > 1)
        words = list(self.slots)
        sizes = np.diff(self.starts)[kept]
        ends = np.cumsum(sizes)
        self.pool = self.pool[np.repeat(self.starts[kept] - ends + sizes, sizes) + np.arange(sizes.sum())]
        self.starts, self.uses = np.concatenate([[0], ends]), np.zeros(len(kept), dtype=np.int32)
        self.slots = {words[i]: n for n, i in enumerate(kept)}

    def _learn(self, words: list[str]) -> None:
        """Encode new words together, and find where the ids of each end."""
        simple, marked, odd = [], [], []
        for word in words:
            (simple if self.simple(word) else odd if _MARK in word or len(self.mark) != 1 else marked).append(word)
        parts, ends = [self.pool], [self.starts]
        size = len(self.pool)
        if simple:
            parts.append(ids := self._ids(" ".join(simple), self.letters))
            ends.append(size + 1 + np.flatnonzero(self.closes[ids]))
            size += len(ids)
        if marked:
            ids = self._ids(f" {_MARK} ".join(marked) + f" {_MARK}")
            cuts = np.flatnonzero(ids == self.mark[0])
            parts.append(np.delete(ids, cuts))
            ends.append(size + cuts - np.arange(len(cuts)))
            size += len(parts[-1])
        for word in odd:
            parts.append(self._ids(word))
            size += len(parts[-1])
            ends.append(np.array([size]))
        self.pool, self.starts = np.concatenate(parts), np.concatenate(ends)
        self.uses = np.append(self.uses, np.zeros(len(words), dtype=np.int32))
        for word in (*simple, *marked, *odd):
            self.slots[word] = len(self.slots)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text; a null text is empty.

        With ``end_id``, that id closes each text.
        """
        # Cutting at blanks, and before a full stop or comma that ends a word, changes no id: words end there anyway.
        plain = pc.ascii_lower(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "))
        plain = pc.replace_substring_regex(plain, "([a-zß-öø-ÿ])([.,]) ", r"\1 \2 ")
        lists = pc.split_pattern(plain, " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.slots) + len(words) > self.cached_words:
            self._forget()
        if new := [w for w in words if w not in self.slots]:
            self._learn(new)
        known = np.fromiter(map(self.slots.__getitem__, words), dtype=np.int64, count=len(words))
        self.uses[known] += 1
        slots = known[coded.indices.to_numpy()]
        first, sizes = self.starts[slots], self.starts[slots + 1] - self.starts[slots]
        ends = np.cumsum(sizes)
        ids = self.pool[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        limits = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])]
        counts = np.diff(limits)
        if end_id is not None:
            ids, counts = np.insert(ids, limits[1:], end_id), counts + 1
        return ids.astype("<u4", copy=False), counts


def id_bytes(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of ids as a binary column of little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64) * 4
    data = np.ascontiguousarray(ids, dtype="<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())
