"""The filter's counts and the scores against plain counting."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from vantage.llm import ngram_lm as lm

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), " end "]


@pytest.mark.parametrize("table_words", [lm.TABLE_WORDS, 300])
def test_scores_against_plain_counts(spark, sf0001, monkeypatch, table_words):
    monkeypatch.setattr(lm.frequent_words, "__defaults__", (table_words,))
    texts = {r.doc_id: plain_tokens(r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held[i] for w in t)
    total, distinct = sum(counts.values()), len(counts)
    rows = lm.document_scores(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    held_rows = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_rows) > sum(r.base_score for r in held_rows)


def test_filter_gives_counts_back(spark):
    texts = [("a b a b c " * 40,), ("a b",), (None,), ("x y z",)]
    docs = spark.createDataFrame(texts, "text string")
    held = lm.fit_filter(docs, sum(len(plain_tokens(t)) for t, in texts))
    import pyarrow as pa

    tokens, bounds = lm.tokens_of(pa.array(["a b c nowhere"]))
    single = held.counts(lm.mixed(tokens))
    assert np.all(np.abs(single[:3] - [81, 81, 40]) <= 0.25 * np.array([81, 81, 40]))
    assert single[3] == 0 and single[4] in (4, 4.5, 5)  # the end token comes once a text
    pairs = held.counts(lm.pair_keys(tokens, bounds))
    assert abs(pairs[1] - 81) <= 20 and pairs[3] == 0


def test_pieces_hold_every_count(spark, monkeypatch):
    monkeypatch.setattr(lm, "SEGMENT_TOKENS", 100)
    rare = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, "common pair " * 500 + rare), (2, "w5 w6 common pair"), (2, "w5 w6 common pair"), (2, "other w7"),
            (None, "w8 w9"), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts, n_tokens = lm.count_words(docs), sum(len(plain_tokens(t)) for _, t in rows)
    whole, cut = lm.fit_filter(docs, n_tokens), lm.fit_filter(docs, n_tokens, max_bytes=400)
    pieces = list(cut.pieces())
    assert whole.n_pieces == 1 and len(pieces) == cut.n_pieces > 5 and all(len(p.bits) <= 400 for p in pieces)
    import pyarrow as pa

    tokens, bounds = lm.tokens_of(pa.array([rare]))
    assert np.all(cut.counts(lm.mixed(tokens)) >= 1) and np.all(cut.counts(lm.pair_keys(tokens, bounds))[1:] >= 1)
    assert cut.counts(lm.mixed(lm.tokens_of(pa.array(["common"]))[0]))[0] > 300
    expected, got = (sorted(map(str, ((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 9), round(r.score, 9))
                                      for r in lm.score_texts(docs, counts, held).collect()))) for held in (whole, cut))
    assert len(got) == len(rows) and got == expected


def test_packed_counts_come_back():
    keys, counts = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 999, np.uint64)), np.arange(1, 1000)
    a, b = lm.unpacked(lm.packed(keys, counts))
    assert np.array_equal(a, keys) and np.array_equal(b, counts)


def test_few_texts_are_hashed_at_once(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(lm, "PORTION", 100)
    texts = ["one two three"] * 50 + [None, "", "long " * 40, ""] + ["four"] * 50
    batch = pa.record_batch([pa.array(texts)], ["text"])
    sizes = []

    def keys_of(tokens, bounds):
        sizes.append(len(tokens))
        return tokens

    keys, counts = zip(*lm.gathered(iter([batch]), keys_of))
    assert max(sizes) == 51 and sum(sizes) == 50 * 4 + 1 + 1 + 41 + 1 + 50 * 2
    assert len(keys) == 1 and sorted(counts[0]) == [40, 50, 50, 50, 50, len(texts)]


def test_odd_rows(spark):
    rows = [(1, None, 1.0), (1, "", 1.0), (None, "the the", 2.0), (None, "the the", 2.0), (4, "the " * 300_000, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n double")
    counts = lm.count_words(docs)
    got = lm.score_texts(docs, counts, lm.fit_filter(docs, 300_009)).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 3, 3, 300_001]
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in got)
    none = docs.limit(0)
    assert lm.score_texts(none, lm.count_words(none), lm.fit_filter(none, 0)).count() == 0
    unseen = lm.score_texts(docs, lm.count_words(none), lm.fit_filter(none, 0)).collect()
    assert all(r.n_known == 0 and r.base_score == 0 for r in unseen)
