"""Repeated strings against a plain scan of all strings, suffix order, and odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from vantage.llm import suffix_dedup as sd


def plain_removal(rows: list[tuple]) -> list[tuple[int, int, bytes]]:
    """(removed, spans, kept) for each (id, text), by looking up every string of 100 bytes."""
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    seen: dict[bytes, None] = {}
    out: list = [None] * len(rows)
    for i in order:
        raw = (rows[i][1] or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - sd.WIDTH + 1):
            string = raw[at:at + sd.WIDTH]
            if string in seen:
                gone[at:at + sd.WIDTH] = True
            seen[string] = None
        spans = int(np.sum(gone[:-1] & ~np.append(False, gone[:-2]))) if len(raw) else 0
        out[i] = int(gone.sum()), spans, bytes(b for b, g in zip(raw, gone) if not g)
    return out


def test_suffix_order():
    rng = np.random.default_rng(1)
    for letters, n in [(2, 900), (3, 2000), (26, 2500), (1, 400), (5, 1), (250, 3000)]:
        raw = rng.integers(0, letters, n).astype(np.uint8)
        if n > 900:
            raw[1200:1500] = raw[100:400]
        wanted = np.flatnonzero(rng.random(n) < 0.6)
        padded = raw.tobytes() + bytes(sd.WIDTH)
        got = sd.suffix_order(raw, wanted)
        keys = [padded[i:i + sd.WIDTH] for i in got]
        assert sorted(got.tolist()) == wanted.tolist() and keys == sorted(keys)


def test_against_all_strings(spark, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(sd, "BUCKET", 5000)

    def made(n):
        return "".join(rng.choice("abcdefgh é\n") for _ in range(n))

    passages = [made(n) for n in (99, 100, 101, 150, 400, 900)]
    rows = []
    for i in range(160):
        parts = [rng.choice([made(rng.randint(0, 200)), rng.choice(passages), rng.choice(passages)[5:140]])
                 for _ in range(rng.randint(0, 5))]
        rows.append((i * 7 % 160, "".join(parts)))
    rows += [(500, None), (501, ""), (502, "a" * 2000), (503, "ab" * 700), (504, "a" * 150), (505, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in sd.remove_repeats(docs).collect()}
    expected = dict(zip((i for i, _ in rows), plain_removal(rows)))
    assert sum(n > 0 for n, _, _ in expected.values()) > 60
    assert {i: x for i, x in got.items() if x != expected[i]} == {}


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(60)) * 1 + "".join(chr(65 + i * 7 % 26) for i in range(90))
    rows = [(1, text, 4), (1, text, 4), (None, text, 4), (3, "x" + text, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int")
    got = sorted((r.doc_id or 0, r.n_removed) for r in sd.remove_repeats(docs).collect())
    assert got == [(0, 0), (1, 150), (1, 150), (3, 150)]
    assert sd.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_keep_their_text(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(60)) + "".join(chr(65 + i * 7 % 26) for i in range(90))
    docs = spark.createDataFrame([(1, text), (1, text), (3, "x" + text)], "doc_id long, text string")
    for parts in (1, 3):
        got = sorted((r.doc_id, r.n_removed) for r in sd.remove_repeats(docs.repartition(parts)).collect())
        assert got == [(1, 0), (1, 0), (3, 150)]


def test_query(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    expected = {i: (len((t or "").encode()), n, s, hashlib.sha256(k).hexdigest())
                for (i, t), (n, s, k) in zip(docs, plain_removal(docs))}
    rows = sd.document_remainders(spark, sf0001).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
