"""Token alignment, shingle groups and manifests on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import alignment, jaccard, jobs, manifest

ODD = [None, "", " ", "word", "two words", " \t\n", "a  b\n <|endoftext|>", "It's 3.5, isn't it? ", "É é “q” 日本 語", "a▁b", "ﬁn ①", "x" * 3000, "the same again " * 40]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, each twice, with null ids and columns named like results."""
    rows = [(i, text, "x", 1) for i, text in enumerate(ODD)] * 2 + [(None, "no id here", "x", 1), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, root string, size int")


def _tokens(text):
    """Ids and byte ends of both tokenizers' tokens, straight from the libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = alignment.read_tokenizers()
    if not hasattr(_tokens, "both"):
        a = Tokenizer.from_str(files.a)
        a.encode_special_tokens = True
        _tokens.both = a, SentencePieceProcessor(model_proto=files.b), [x.as_py() for x in alignment._loaded(files)[2]], [x.as_py() for x in alignment._loaded(files)[3]]
    a, b, a_bytes, b_bytes = _tokens.both
    if not text:
        return None
    sides = []
    for ids, parts in ((a.encode(" " + text, add_special_tokens=False).ids, a_bytes), (b.encode(text), b_bytes)):
        if b"".join(parts[i] for i in ids) != (" " + text).encode():
            return None
        sides.append((ids, np.cumsum([len(parts[i]) for i in ids]).tolist()))
    return sides


@pytest.mark.parametrize("pass_pairs", [4_000_000, 60])
def test_alignment_equals_brute_force(spark, odd, pass_pairs):
    links, groups = [], []
    for text in [r["text"] for r in odd.collect()]:
        found, cut = [], []
        if (sides := _tokens(text)) is not None:
            (a, a_ends), (b, b_ends) = sides
            for i, j in itertools.product(range(len(a)), range(len(b))):
                if max(([0] + a_ends)[i], ([0] + b_ends)[j]) < min(a_ends[i], b_ends[j]):
                    found.append((a[i], b[j]))
            i = j = 0
            for end in sorted(set(a_ends) & set(b_ends)):
                p, q = a_ends.index(end) + 1, b_ends.index(end) + 1
                cut.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
                i, j = p, q
        links.append(found)
        groups.append((len(sides[0][0]), len(sides[1][0]), cut) if sides else (0, 0, []))
    counts = Counter(itertools.chain(*links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    want = sorted(
        str((n_a, n_b, len(cut), len(found), sum(counts[x] == best[x[1]] for x in found), sum(counts[x] for x in found), hashlib.sha256(";".join(cut).encode()).hexdigest() if cut else ""))
        for found, (n_a, n_b, cut) in zip(links, groups)
    )
    got = alignment.align_documents(odd, pass_pairs=pass_pairs).drop("doc_id").collect()
    assert sorted(str(tuple(r)) for r in got) == want
    assert alignment.align_documents(odd.where("false")).count() == 0


def _groups(rows, percent, shingle=3):
    """Set sizes and smallest linked ids, by comparing all pairs."""
    sets, least = {}, {}
    for i, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        runs = {tuple(words[k : k + shingle]) for k in range(len(words) - shingle + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
        least[i] = i
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(least[a] != least[b] for a, b in pairs):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("percent,tile", [(90, 2_000_000), (70, 500)])
def test_shingle_groups_equal_all_pairs(spark, percent, tile):
    draw = random.Random(4)
    word = lambda: draw.choice("abcdefghij") + draw.choice("klmnopqrst") + draw.choice("uvwxyz")
    notice = [word() for _ in range(30)]
    texts = [*ODD, "One two", "one TWO", "one two three four"]
    for _ in range(6):  # near copies of several pages, and a notice that many texts share
        page = [word() for _ in range(60)]
        for _ in range(12):
            copy = list(page)
            for _ in range(draw.choice([0, 1, 1, 2, 3])):
                copy[draw.randrange(60)] = word()
            texts.append(" ".join(copy + (notice if draw.random() < 0.7 else [])))
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, size int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.group_similar_documents(frame, percent=percent, tile_shingles=tile).collect()}
    assert got == _groups(rows, percent)


def test_shingle_groups_of_repeated_rows_null_ids_and_no_rows(odd):
    got = jaccard.group_similar_documents(odd).collect()
    assert len(got) == odd.count()
    assert sorted((r["doc_id"], r["component_id"]) for r in got if r["doc_id"] is not None) == sorted((i, i) for i in [*range(len(ODD))] * 2)
    assert jaccard.group_similar_documents(odd.where("false")).count() == 0


def _sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_manifest_folds_to_one_root(spark):
    rows = [(i, source, f"Text {i}" if i % 7 else None) for i in range(300) for source in [["a", None, "é", "b"][0 if i < 270 else i % 4]]]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    made = manifest.build_manifest(frame, "source", "doc_id", ["doc_id", "text"]).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    code = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"

    def root(digests):
        while len(digests) > 1:
            digests = [_sha(digests[k : k + 16]) for k in range(0, len(digests), 16)]
        return digests[0]

    trees = {s: root([_sha([code(i), code(t)]) for i, of, t in rows if of == s]) for s in (None, "a", "b", "é")}
    top = root(list(trees.values()))
    sources = {i: s for i, s, _ in rows}
    assert len(made) == 300
    assert all(r["folded"] == r["root"] == top and r["subroot"] == trees[sources[r["doc_id"]]] for r in made)
    first = next(r for r in made if r["doc_id"] == 0)
    assert [len(s["left"] + s["right"]) // 64 for s in first["path"]] == [15, 15, 1, 3]


def test_changed_copies_do_not_verify(spark, odd):
    # Made-up copies: some with a changed letter.
    rows = odd.select("doc_id", "text", F.lit(None).cast("string").alias("source"), F.lit("en").alias("lang"), F.length("text").alias("n_chars"))
    copies = rows.withColumn("copied_text", F.translate("text", "w", "W"))
    found = jobs.verify_copies(copies).collect()
    assert len(found) == odd.count() and len({r["root"] for r in found}) == 1
    assert {r["doc_id"] for r in found if not r["verified"]} == {3, 4}
    assert jobs.verify_copies(copies.where("false")).count() == 0
