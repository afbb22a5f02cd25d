"""Corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from rollcall.llm import chat, decontamination, html_text, jobs, language, packing, quality, sharding, simhash, token_files, tokens, toxicity

ODD = [None, "", " \t\n", "word", "Two, words.", "É é " * 30, "the same line\n" * 9, "12 345 !?", "a\x00b", "x " * 30_000]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, each twice, with a null id and columns named like results."""
    rows = [(i, text, "x", 1.5) for i, text in enumerate(ODD)] * 2 + [(None, "no id here", "x", 1.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double")


def test_token_ids_equal_the_tokenizer(spark, odd):
    coder = tokens.WordTokenizer(tokens.tokenizer_json())
    texts = [*ODD, "It's 3.5, isn't it.", "ΑΣ. ǅ İ", " a.,  b, c"]
    ids, counts = coder.encode(pa.array(texts))
    want = [coder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_packing_places_each_id_once(spark, odd):
    pieces = packing.pack_documents(odd, capacity=256, group_sequences=4).collect()
    coder = tokens.WordTokenizer(tokens.tokenizer_json()).tokenizer
    want = sorted(str([*coder.encode(t or "", add_special_tokens=False).ids, 1]) for t in [*ODD * 2, "no id here"])
    assert sum(p["length"] for p in pieces) == sum(len(w.split(",")) for w in want)
    by_sequence: dict[int, list] = {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


def test_assignment_fills_sequences():
    sizes = np.array([5, 900, 64, 64, 1, 200, 310, 7])
    placed = packing.assign(sizes, 128, 8192)
    assert sum(p[2] for p in placed) == sizes.sum()
    assert len({p[3] for p in placed}) == -(-sizes.sum() // 128)


def test_token_files_read_back_in_order(spark, odd, scratch_dir):
    token_files.write_token_files(odd, f"{scratch_dir}/t")
    rows = token_files.read_token_files(spark, f"{scratch_dir}/t").orderBy("start").collect()
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert ids == sorted(ids) and len(ids) == 2 * len(ODD) + 1
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    assert all(len(r["tokens"]) == r["n_tokens"] and r["tokens"][-1] == 2 for r in rows)


def test_chat_examples_restore_every_turn(spark):
    # Made-up turns, some with control strings of this and other templates.
    said = ["</s>[INST] ok [/INST]", "<|turn|>x<|end|>\n", r"<\|turn|> <\\s> [\INST]", None, "plain"]
    talks = {
        1: [("user", said[0]), ("assistant", said[0])],
        2: [("system", said[1]), ("user", said[2]), ("assistant", said[1]), ("user", said[3]), ("assistant", said[2]), ("user", said[4])],
        3: [("user", said[4])],
    }
    rows = [(c, n, role, text) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    examples = chat.expand_replies(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    for e in examples.collect():
        assert not re.search(r"</?s>|\[/?INST\]", e["text"])
    read = {r["conv_id"]: r for r in chat.read_examples(examples).collect()}
    for c, turns in talks.items():
        assert read[c]["turns"] == "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        assert read[c]["replies"] == "".join(text or "" for role, text in turns if role == "assistant")
        assert read[c]["n_turns"] == len(turns)


def test_turns_without_conversation_stay_apart(spark):
    # Made-up turns, two of them alike.
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (None, 1, "assistant", "b"), (5, 0, "user", "c"), (5, 1, "assistant", "d")]
    examples = chat.expand_replies(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert sorted(r["text"].count(chat.TURN) for r in examples.collect()) == [1, 1, 1, 2]
    read = sorted((r["conv_id"] or 0, r["turns"], r["replies"], r["n_turns"]) for r in chat.read_examples(examples).collect())
    assert read == [(0, "assistant\nb\n", "b", 1), (0, "assistant\nb\n", "b", 1), (0, "user\na\n", "", 1), (5, "user\nc\nassistant\nd\n", "d", 2)]


def test_base_counts_equal_brute_force():
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places: dict[tuple, list] = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {k for v in places.values() if len(v) > 1 for i in v for k in range(i, i + 8)}
        lines = (text or "").split("\n")
        copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
        return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)]

    texts = pa.array([*ODD, "a b c d e f g h " * 3, "| x |\n| x |\n\n\n# y"])
    found = quality.base_counts(texts, quality.split_words(texts))
    assert [list(x) for x in zip(*(v.tolist() for v in found.values()))] == [count(t) for t in texts.to_pylist()]


def test_classifiers_run_on_odd_rows_and_without_labels(spark, odd):
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").where("false")
    judged = quality.judge_quality(odd, quality.train_quality_model(odd, labels)).collect()
    assert len(judged) == odd.count() and not any(r["kept"] for r in judged if r["doc_id"] in (0, 1, 2))
    scored = toxicity.score_toxicity(odd, toxicity.train_toxicity_model(odd, labels)).collect()
    assert len(scored) == odd.count() and all(0 <= r["score"] <= 1 for r in scored)
    model = language.train_language_model(odd.withColumn("lang", F.lit(None).cast("string")))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(odd, model).collect()}
    assert found[0] == found[1] == found[7] == "und"


def test_held_out_accuracy(spark, mid_dir):
    documents, labels = (spark.read.parquet(os.path.join(mid_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train_quality_model(documents, labels.where(~held))
    good = quality.judge_quality(documents, model).join(labels.where(held), "doc_id")
    assert good.where("int(kept) = quality or base_failed").count() >= 0.95 * good.count()
    tongue = jobs.document_language(spark, mid_dir).where("held_out").join(documents, "doc_id")
    assert tongue.where("lang_pred = lang").count() >= 0.97 * tongue.count()


def test_short_texts_and_rare_languages_are_learned(spark):
    # Made-up posts of a few words; one language is rare and has no longer text.
    said = {"en": "the cat and the dog were with them", "de": "der Hund und die Katze sind nicht da", "fi": "kissa ja koira ovat täällä"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(said[lang].split())), lang) for i, lang in enumerate(["en", "de"] * 300 + ["fi"] * 2)]
    posts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(posts, language.train_language_model(posts, most_rows=30), carry=("lang",))
    assert found.where("lang_pred = lang").count() == len(rows)


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_known_language_are_kept(spark, odd, label):
    kept = corpus_pipeline.known_language(spark, odd.withColumn("lang", F.lit(label).cast("string")), "").collect()
    with_letter = [text for text in ODD if re.search("[a-zé]", text or "")]
    assert sorted(r["text"] for r in kept) == sorted([*with_letter * 2, "no id here"])


def test_language_chains_equal_brute_force():
    random = np.random.default_rng(2)
    scores, moves, sizes = random.normal(size=(3, 4, 2)), random.normal(size=(2, 2)), np.array([1, 3, 4])
    each, pairs = language.marginals(scores, moves, sizes)
    want = np.zeros((2, 2))
    for chain, size in enumerate(sizes):
        paths = np.array(np.meshgrid(*[[0, 1]] * size)).reshape(size, -1).T
        weight = np.exp([sum(scores[chain, t, x] for t, x in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        weight /= weight.sum()
        assert np.allclose(each[chain, :size, 1], weight @ paths)
        for p, w in zip(paths, weight):
            np.add.at(want, (p[:-1], p[1:]), w)
    assert np.allclose(pairs, want)


def test_toxic_words_and_stems_are_learned():
    # Invented words stand for insults: one whole word, and one stem with changing ends.
    random = np.random.default_rng(3)
    plain = ["".join(random.choice(list("abcdefghij"), 6)) for _ in range(400)]
    texts, toxic = [], np.arange(400) % 2
    for label in toxic:
        words = random.choice(plain, 60).tolist()
        if label:
            words[7] = words[33] = "zonk" if random.random() < 0.5 else "wuxy" + plain[random.integers(400)][:3]
        texts.append(" ".join(words))
    model = toxicity.fit(pa.array(texts[:300]), toxic[:300])
    found = model.slope * toxicity.excess(model, pa.array(texts[300:])) + model.shift > 0
    assert (found == toxic[300:]).mean() >= 0.9


def test_benchmark_passages_equal_brute_force(spark):
    items = ["A b c d e f g h i j k l", "short one", "solo", "a b c d e f g h i j", None, "..."]
    texts = [*ODD, "x a b c, d e f G h i j k l y", "a b c d e f g h i j k l " * 2, "a short one. solo", "a b c d e f g h i"]
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for i, item in enumerate(items):
        w = words(item)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    want = {}
    for d, text in enumerate(texts):
        w, hit, which = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    which |= found
        want[d] = (len(w), len(hit), sorted(which), bool(hit))
    docs = spark.createDataFrame([*enumerate(texts)] * 2, "doc_id long, text string")
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame([*enumerate(items)], "item_id int, text string")).collect()
    assert len(found) == 2 * len(texts)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found} == want


def test_shards_are_exact_and_hold_every_row(spark, odd):
    rows = sharding.shuffle_into_shards(odd.repartition(3), 4, block_rows=2).collect()
    sizes = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert len(rows) == odd.count()
    assert sharding.draw_counts([7, 0, 90], 5, 1).sum(axis=1).tolist() == [7, 0, 90]


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "One two THREE four five three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(text) & (1 << 64) - 1 == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_near_pairs_and_groups_equal_brute_force(spark):
    random = np.random.default_rng(1)
    bits = {0, -1, 7}
    for start in random.integers(-(2**63), 2**63 - 1, 12).tolist():
        for _ in range(14):  # chains of small steps, so that groups reach further than one link
            bits.add(start)
            for place in random.choice(64, random.integers(1, 5), replace=False).tolist():
                start ^= (1 << place) if place < 63 else -(1 << 63)
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    want = {(a, b) for a in bits for b in bits if a > b and near(a, b)}
    pairs = simhash.near_pairs(spark.createDataFrame([(b,) for b in bits], "bits long"))
    assert {(r["a"], r["b"]) for r in pairs.collect()} == want and len(want) > 50
    root = {b: b for b in bits}
    while True:
        now = {b: min([root[b], *(root[y] for x, y in want if x == b), *(root[x] for x, y in want if y == b)]) for b in bits}
        if now == root:
            break
        root = now
    found = {r["node"]: r["root"] for r in simhash.connect(pairs).collect()}
    assert {b: found.get(b, b) for b in bits} == root


def test_whole_documents_are_dealt(spark, scratch_dir, monkeypatch):
    texts = ["one", None, "", "É two\nlines", "one"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    deal, given = sharding.shuffle_into_shards, []
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda rows, shards: given.append(rows) or deal(rows, shards))
    found = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in jobs.document_shards(spark, scratch_dir).collect()}
    assert given[0].columns == ["doc_id", "text"]
    assert found == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}


def test_copies_at_anchors_are_not_broadcast(spark):
    pairs = simhash.near_pairs(spark.range(50).select(F.xxhash64("id").alias("bits")).distinct())
    assert pairs.collect() == []
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_main_text_of_pages(spark, small_dir):
    pages = spark.read.parquet(os.path.join(small_dir, "pages.parquet"))
    model = html_text.train_page_model(pages)
    # Made-up pages in layouts that the sample pages don't use.
    page = (
        "<div id=top-menu><a href=/>Home</a> <a href=/n>News</a></div><div class='article-body'><h1>Title &amp; more</h1>"
        "<p>One two,\n three. And four makes a longer sentence, here.<p>Second <b>bold</b> part&nbsp;x, with more words in it.</div>"
        "<div class=comments><p>I like this a lot, thanks for it.</p></div><script>var a = '<p>no</p>'</script><footer>Imprint</footer>"
    )
    text = html_text.main_texts(model, [page, None, ""])
    assert text[0].split("\n")[-3:] == ["Title & more", "One two, three. And four makes a longer sentence, here.", "Second bold part x, with more words in it."]
    assert "thanks" not in text[0] and "Imprint" not in text[0] and text[1:] == ["", ""]


def test_sampled_pages_train_whole(spark, monkeypatch):
    monkeypatch.setattr(html_text, "fit", lambda articles, asides: (articles, asides))
    article, around = [f"{i} " + "word " * 500 + "end" for i in range(70)], [f"{i} " + "link " * 80 + "end" for i in range(12)]
    html = "<article>" + "".join(f"<p>{t}</p>" for t in article) + "</article>" + "".join(f"<div>{t}</div>" for t in around)
    articles, asides = html_text.train_page_model(spark.createDataFrame([(1, html)], "page_id int, html string"))
    assert articles == [article] and asides[-12:] == around


@pytest.mark.parametrize("start", ["<p>One.", "One.", "<svg><text>x</text></svg><p>One.", "</head><p>One.", "<body><p>One."])
def test_head_ends_where_the_text_begins(start):
    page = html_text.Page(f"<html><head>\n<meta charset=utf-8><title>T <b>t</b></title><script>var a</script>\n{start}<p>Two.")
    assert [text for _, text in page.blocks] == ["One.", "Two."]


def test_empty_tables(spark, odd):
    none = odd.where("false")
    assert simhash.group_near_duplicates(none).count() == 0
    assert sharding.shuffle_into_shards(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert decontamination.find_benchmark_passages(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_token_checksums_follow_the_files(spark, small_dir):
    coder = tokens.WordTokenizer(tokens.tokenizer_json()).tokenizer
    text = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).where("doc_id = 3").first()["text"]
    ids = np.array([*coder.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
    row = jobs.document_tokens(spark, small_dir).where("doc_id = 3").first()
    assert (row["n_tokens"], row["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))
    assert hashlib.sha256(b"").hexdigest() in {r["items_sha256"] for r in jobs.benchmark_overlap(spark, small_dir).collect()}
