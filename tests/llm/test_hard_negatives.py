"""Hard negatives, compared with scoring every anchor against every row."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from vantage.llm import hard_negatives as hard


def brute_force(rows, every, low=80, high=100):
    """``rows``: (id, label, vector), ids unique."""
    rows = [(i, g, [math.floor(x * 256) for x in v]) for i, g, v in rows
            if None not in (i, g, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, own, u in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, g) for i, g, v in rows)
        for p, i, _ in [s for s in scored if s[2] == own and s[1] != a][:5]:
            found = [s for s in scored if s[2] != own and low * -p <= 100 * -s[0] <= high * -p][:5]
            out += [(a, i, rank, n[1], -p, -n[0]) for rank, n in enumerate(found, 1)]
    return sorted(out)


def mined(spark, rows, every, **options):
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("score", F.lit("x"))
    return sorted(map(tuple, hard.hard_negatives(table, F.col("vec_id") % every == 0, **options).collect()))


def test_odd_vectors(spark):
    """Made-up vectors with ties, zeros, missing parts, different lengths and a repeated row."""
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(3)), (rng.integers(-3, 4, 4) / 4).tolist()) for i in range(300)]
    rows += [(900 + i, i % 2, [0.5, 0.5, 0.25, 0.0]) for i in range(60)]
    rows += [(1000, 1, [0.0] * 4), (1001, None, [1.0] * 4), (1002, 1, None), (1003, 1, [1.0, None, 0.0, 0.0]), (None, 1, [1.0] * 4),
             (1004, 0, [float("nan")] * 4), (1005, 0, [float("inf")] + [0.0] * 3), (1006, 2, [0.5, 0.5]), (1010, 2, []),
             (1015, 1, [3000.0, -2000.0, 0.0, 1.5])]
    want = brute_force(rows, 5)
    assert len(want) > 500 and mined(spark, [*rows, rows[10], rows[1]], 5) == want
    assert mined(spark, [], 5) == []
    assert mined(spark, [(0, 1, [1.0]), (1, 2, [1.0])], 5) == []


def test_many_blocks(spark, monkeypatch, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "label", "embedding")
    monkeypatch.setattr(hard, "BLOCK", 5000)
    rows = [tuple(r) for r in vectors.collect()]
    assert mined(spark, rows, 10) == brute_force(rows, 10)


def test_blocks_in_separate_tasks(spark, monkeypatch, sf001):
    """Blocks must meet wherever they are, not only when all of them share one task."""
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "label", "embedding")
    monkeypatch.setattr(hard, "BLOCK", 5000)
    rows = [tuple(r) for r in vectors.collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert mined(spark, rows, 10) == brute_force(rows, 10)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_huge_components():
    left = np.array([[1 << 30, 3], [1, 1]])
    assert hard.products(left, left).tolist() == [[(1 << 60) + 9, (1 << 30) + 3], [(1 << 30) + 3, 2]]


def test_walk_ends_early():
    """In narrow clusters an anchor must not score the whole list."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(50, 16))
    vectors = np.floor(256 * (centres[rng.integers(50, size=20_000)] + rng.normal(size=(20_000, 16)) / 20)).astype(np.int64)
    anchors = np.floor(256 * (centres[0] + rng.normal(size=(40, 16)) / 20)).astype(np.int64)
    units, sizes = hard.directions(vectors)
    own, own_sizes = hard.directions(anchors)
    centre = hard.directions(own.sum(axis=0)[None])[0][0]
    away = np.arccos(np.clip(units @ centre, -1, 1)) - np.arccos(own @ centre).max()
    search, ids, scores, scored = hard.walk(
        np.arange(len(vectors)), vectors, sizes * np.cos(np.maximum(away, 0)), lambda a, c: np.full((len(a), len(c)), True),
        anchors, own_sizes, np.arange(40), np.full(40, -hard.FARTHEST), np.full(40, hard.FARTHEST), 5)
    every = anchors @ vectors.T
    for i in range(40):
        best = np.lexsort((np.arange(len(vectors)), -every[i]))[:5]
        assert ids[search == i].tolist() == best.tolist() and scores[search == i].tolist() == every[i, best].tolist()
    assert scored < every.size / 5
