"""Whitening, BPE encoding and word use per source, against plain versions on small rows.

All texts, names and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skycatalog.llm import bpe, divergence, whitening
from skycatalog.llm.perfect_hash import PerfectHash, Spans


@pytest.mark.parametrize("weight", ["one", "copies"])
def test_whitening_equals_a_plain_covariance(spark, weight):
    draw = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in draw.normal(0, 0.3, (60, 6))]
    vectors += vectors[:5] * 40 + [None, [0.1, None, 0.0], [float("nan")] * 6, [float("inf")] * 6, [], [0.5, 0.5]]
    table = spark.createDataFrame([(i, v, 1, "kept") for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, component int, _w string")
    got = {(r.vec_id, r.component): r for r in whitening.whiten(table, weight=weight).collect()}
    whole = {i: np.floor(np.array(v) * 256) for i, v in enumerate(vectors[:260])}
    fit = np.array(list(whole.values())) if weight == "copies" else np.unique(np.array(list(whole.values())), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(got) == {(i, c) for i in whole for c in (1, 2, 3, 4)} and {r._w for r in got.values()} == {"kept"}
    for c in (1, 2, 3, 4):
        want = {i: (x - fit.mean(0)) @ axes[:, -c] / np.sqrt(values[-c]) for i, x in whole.items()}
        sign = np.sign(want[0] * got[0, c].whitened)
        assert all(got[i, c].whitened == pytest.approx(sign * w, abs=1e-9) for i, w in want.items())
        assert got[0, c].explained == pytest.approx(values[-c] / values.sum()) and got[0, c].identity_error < 1e-9
    assert all(got[i, 1].deviation == int(((len(fit) * x - fit.sum(0)) ** 2).sum()) for i, x in whole.items())


def test_whitening_without_variance(spark):
    one = spark.createDataFrame([(1, [0.5, -0.0]), (2, [0.5, -0.0])], "vec_id long, embedding array<float>")
    rows = whitening.whiten(one).collect()
    assert len(rows) == 4 and {(r.n, int(r.deviation), r.whitened, r.explained) for r in rows} == {(1, 0, None, 0.0)}
    assert whitening.whiten(one.limit(0)).count() == 0
    # Entries whose squared distances need more than 64 bits.
    wide = spark.createDataFrame([(1, [1e10]), (2, [-1e10]), (3, [0.0])], "vec_id long, embedding array<double>")
    assert max(int(r.deviation) for r in whitening.whiten(wide).collect()) == (3 * 256 * 10 ** 10) ** 2


ODD_TEXTS = ["", None, "  ", "Hello, WORLD's 2nd day", "x<|endoftext|>y <|STARTOFTEXT|>", "İstanbul ΣΣ ét́",
             " ́start", "\x1c\x85 a\x0bb", "日本語の文章", "\U0001f600\U0001f600 ok", "w" * 5000, "don't I'LL",
             "long " * 3000]


@pytest.mark.parametrize("frequent_words", [0, 6, 1000])
def test_encoding_equals_the_tokenizer(spark, frequent_words):
    tokenizer = bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(4)
    pool = "ab cD'éß́İ가 \t\n .,!<|>09½ﬁ"
    texts = ODD_TEXTS + ["".join(draw.choices(pool, k=draw.randrange(40))) for _ in range(200)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "same id", "x"), (3, "same id", "x"), (None, "no id", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe.decode(bpe.encode(table, tokenizer, frequent_words), tokenizer).collect()
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == want
    assert all(r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False) for r in got)
    assert all(r.ids_sha256 == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest() for r in got)
    assert bpe.encode(table.limit(0), tokenizer).count() == 0


def test_texts_that_share_an_id_keep_their_own_words(spark):
    tokenizer = bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = spark.range(400_000).select(F.concat(F.lit("word"), F.col("id"), F.lit(" next"), F.col("id")).alias("text"))
    # Different texts with the same 32-bit hash, under one doc_id.
    alike = texts.groupBy(F.hash("text")).agg(F.collect_list("text").alias("texts")).where(F.size("texts") > 1).first().texts
    table = spark.createDataFrame([(i, t) for i in (1, None) for t in alike], "doc_id long, text string")
    got = Counter((r.doc_id, tuple(r.ids)) for r in bpe.encode(table, tokenizer, 0).collect())
    assert got == Counter((i, tuple(tokenizer.encode(t, add_special_tokens=False).ids)) for i in (1, None) for t in alike)


def test_encoding_shuffles_rare_words_and_texts_once(spark):
    tokenizer = bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    table = spark.createDataFrame([(1, "some words"), (2, "more words")], "doc_id long, text string")
    encoded = bpe.encode(table, tokenizer)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (encoded, bpe.decode(encoded, tokenizer))]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2, 2]
    assert plans[0].count("MapInArrow") == plans[1].count("MapInArrow")  # decoding needs no Python process


def test_equal_words_are_looked_up_once(monkeypatch):
    looked_up = []
    monkeypatch.setattr(bpe.PerfectHash, "number", lambda self, terms, hashes, number=bpe.PerfectHash.number:
                        looked_up.append(len(hashes)) or number(self, terms, hashes))
    long = "é" * 40
    words = bpe.WordNumbers([b"the", "été".encode(), b"w" * 64], [long.encode()])
    some = ["the", "th", "été", "the", "w" * 64, "w" * 65, long, long + "é", "thé"]
    assert words.number(pa.array(some * 1000)).tolist() == [1, 0, 2, 1, 3, 0, 4, 0, 0] * 1000
    assert looked_up == [5]  # different words of up to 64 bytes
    assert bpe.WordNumbers([], []).number(pa.array(some)).tolist() == [0] * len(some)


@pytest.mark.parametrize("slice_bytes", [1, 40, 1 << 20])
def test_word_numbers_and_gaps_give_the_words_back(monkeypatch, slice_bytes):
    monkeypatch.setattr(bpe, "SLICE_BYTES", slice_bytes)
    texts = ["", " \t\n\x0b\x0c\r ", "", "a b  a\x1cc", "日本 b\x85\u3000b a ", "a", "", "\nnew b new\r\nnew " * 9, " "]
    names = [b"b", b"a"]
    shared = SimpleNamespace(value=bpe.WordNumbers(names, []))
    table = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts)})
    batches = [table.slice(0, 3), table.slice(3), table.slice(0, 0)]
    numbers = {r["doc_id"]: bpe._unpacked(r["part"][4:]).tolist() for b in bpe._number_words(shared)(batches) for r in b.to_pylist()}
    gaps = {(r["doc_id"], r["at"]): r["word"].encode() for b in bpe._rare_words(shared)(batches) for r in b.to_pylist()}
    for i, text in enumerate(texts):
        places = itertools.count(1)
        assert [names[n - 1] if n else gaps.pop((i, next(places))) for n in numbers[i]] == text.encode().split()
    assert not gaps


def test_perfect_hash_numbers_its_terms_only():
    draw = random.Random(5)
    terms = list({bytes(draw.choices(b"abc\xc3\xa9", k=draw.choice([1, 2, 7, 8, 9, 16, 17, 300]))) for _ in range(4000)})
    known, others = terms[::2], terms[1::2]
    table = PerfectHash(known)
    for some, want in ((known, list(range(len(known)))), (others, [-1] * len(others))):
        spans = Spans.of(some)
        assert table.number(spans, spans.hashes()).tolist() == want


def _plain_divergence(rows, min_documents, top):
    """Every share of every term, computed one by one."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    documents, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        terms = re.findall(divergence.TERM, (text or "").translate(lower))
        documents[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = [(-sum(abs(p[t] - own[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(usual[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return out


@pytest.mark.parametrize("max_bytes", [divergence.BROADCAST_BYTES, 1])
def test_divergence_equals_a_plain_count(spark, monkeypatch, max_bytes):
    if max_bytes == 1:  # several shards, one pass for each, small blocks and tiles
        for name, value in (("SHARD_TERMS", 40), ("BROADCAST_BYTES", 1), ("BLOCK_TERMS", 16), ("TILE_SOURCES", 3)):
            monkeypatch.setattr(divergence, name, value)
        monkeypatch.setattr(divergence.count_terms, "__defaults__", (1,))
    draw = random.Random(6)
    words = ["".join(draw.choices("abABéÉ日", k=draw.randrange(1, 4))) for _ in range(150)]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(60))) + draw.choice(["", ".", "1"]), draw.choice(["x", "y"]), f"s{draw.randrange(8)}")
            for _ in range(400)]
    rows += [(None, "x", "s1"), ("", None, None), ("lone words", "z", None), ("lone", "z", "other"), ("a" * 100_000 + " b", "x", "s2")] * 2
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, number int")
    got = [tuple(r) for r in divergence.divergence(table, min_documents=4, top_terms=7).collect()]
    assert sorted(got) == sorted(_plain_divergence(rows, 4, 7))
    assert divergence.divergence(table.limit(0)).count() == 0
