"""Benchmark passages against a brute-force search of all windows, and odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from vantage.llm import decontaminate as dc


def plain_shingles(words: list[str]) -> dc.Counter:
    width = min(dc.SHINGLE, len(words))
    return dc.Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1)) if words else dc.Counter()


def test_against_all_windows(monkeypatch):
    monkeypatch.setattr(dc, "CHUNK", 100)
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)]

    def text(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [text(n) for n in (3, 6, 9, 15, 24, 40, 60, 60, 61)]
    docs = []
    for i in range(150):
        doc = text(rng.randint(0, 120))
        if i % 3 == 0:
            copy = list(rng.choice(items))
            if len(copy) > 50 and rng.random() < 0.7:
                at = rng.randrange(len(copy))
                copy[at:at + 1] = [["new"], [], ["new", copy[at]]][i % 9 // 3]
            elif rng.random() < 0.3:
                copy = copy[1:]
            at = rng.randint(0, len(doc))
            doc[at:at] = copy
        docs.append(doc)
    expected, close = set(), set()
    for i, doc in enumerate(docs):
        for k, item in enumerate(items):
            best = max((dc.similarity(plain_shingles(item), plain_shingles(doc[a:a + len(item)]))
                        for a in range(max(1, len(doc) - len(item) + 1))), default=0)
            if best >= dc.SIMILARITY:
                expected.add((i, k))
            elif best > 0.6:
                close.add((i, k))  # a window one word longer or shorter may still reach it
    index = dc.ItemIndex.of(list(range(len(items))), [" ".join(x).upper() + "!" for x in items])
    found = {(t, i) for t, i, *_ in index.passages(pa.array([", ".join(d) for d in docs]))}
    assert len(expected) > 30 and expected <= found and found <= expected | close


def test_passages_of_all_lengths():
    """The best passage is found when the item is cut short or has words put in, with other text around it."""
    rng = random.Random(4)

    def text(n):
        return [f"w{rng.randrange(900)}" for _ in range(n)]

    item, short = text(59), "a b c d e a b c d e a b c d e f g h i j".split()
    copies = [(item, item[:52]), (item, item[7:]), (item, item[4:56]), (item, item[:30] + text(3) + item[30:]),
              (item, item[:20] + text(5) + item[20:]), (item, item[:25] + item[28:]), (item, item[:40]),
              (short, short[:18]), (short, short[:5] + short)]
    for own, copy in copies:
        doc = text(25) + copy + text(25)
        known = plain_shingles(own)
        best = max(dc.similarity(known, plain_shingles(doc[a:b]))
                   for a in range(len(doc)) for b in range(a + len(own) // 2, min(len(doc), a + 2 * len(own)) + 1))
        found = list(dc.ItemIndex.of([0], [" ".join(own)]).passages(pa.array([" ".join(doc)])))
        assert [round(s, 9) for _, _, s, *_ in found] == ([round(best, 9)] if best >= dc.SIMILARITY else [])


def test_spans_and_odd_rows(spark):
    item = "Which city, on a river, has the oldest stone bridge of the whole country today?"
    rows = [(1, f"Été à Paris. {item.upper()} And more.", "x"), (1, f"Été à Paris. {item.upper()} And more.", "x"),
            (2, None, "x"), (3, "", "x"), (None, "nothing to see here", None), (5, "filler words " * 100_000 + item, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "?!")], "item_id long, text string")
    got = dc.find_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in got) == [(1, 7, 1.0), (1, 7, 1.0), (5, 7, 1.0)]
    for r in got:
        assert re.findall(r"\w+", r.passage) == re.findall(r"\w+", item.lower())
        text = next(t for i, t, _ in rows if i == r.doc_id).lower().encode()
        assert text[r.start_byte:r.end_byte].decode() == r.passage
    assert dc.find_items(docs.limit(0), items).count() == 0 == dc.find_items(docs, items.limit(0)).count()


def test_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(dc, "ITEMS_AT_ONCE", 3)
    texts = [" ".join(f"a{i}b{j}" for j in range(12)) for i in range(10)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dc.find_items(table, table, item_id_col="doc_id").collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(10)]


def test_radius_is_covered():
    """Every fingerprint within the radius shares enough near blocks to be compared."""
    rng = np.random.default_rng(2)
    near = set(dc.NEAR.tolist())
    for _ in range(2000):
        flips = rng.choice(64, rng.integers(0, dc.RADIUS + 1), replace=False)
        change = np.array([sum(1 << int(f) for f in flips)], np.uint64).view(np.uint16)
        assert sum(int(c) in near for c in change) >= 2
