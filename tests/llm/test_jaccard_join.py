"""The near-duplicate join against all pairs compared plainly, and odd rows."""

from __future__ import annotations

import random
import re

import pytest

from vantage.llm import jaccard_join as jj
from vantage.operators.components import connected_components


def plain_set(text: str | None) -> frozenset:
    words = re.findall(r"\w+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain_classes(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: plain_set(t) for i, t in texts.items()}
    near = {i: [j for j in sets if j != i and (sets[i] == sets[j] or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))]
            for i in sets}
    classes: dict[int, int] = {}
    for i in sorted(sets):
        stack = [i] if i not in classes else []
        while stack:
            j = stack.pop()
            if j not in classes:
                classes[j] = i
                stack += near[j]
    return {i: (classes[i], len(near[i])) for i in sets}


@pytest.mark.parametrize("block", [jj.BLOCK, 7])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jj, "BLOCK", block)
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(500)]
    texts: dict[int, str | None] = {}
    for source in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 60, 150, 300]))]
        for _ in range(rng.choice([1, 2, 40])):
            copy = words[:]
            for _ in range(rng.randint(0, max(1, len(words) // 60))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts) * 3] = ", ".join(copy).title()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in jj.near_duplicates(docs).collect()}
    assert got == plain_classes(texts)


def test_odd_rows(spark):
    long_text = " ".join(f"x{i % 7919}" for i in range(200_000))
    rows = [(1, None, 5), (2, "", 5), (3, "!?", 5), (4, "one two", 5), (4, "one two", 5), (None, "One two.", None),
            (7, long_text, 1), (8, long_text + " more", 1), (9, "alone here", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id long")
    got = sorted(((r.doc_id or 0, r.class_id, r.n_links) for r in jj.near_duplicates(docs).collect()))
    assert got == [(0, 4, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 2), (4, 4, 2), (7, 7, 1), (8, 7, 1), (9, 9, 0)]
    assert jj.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    rng = random.Random(5)
    path = list(range(100, 160))
    rng.shuffle(path)
    edges = [*zip(path, path[1:]), *((7, i) for i in range(8, 30)), (3, 3), (1, 2), (2, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 100 for i in path} | {i: 7 for i in range(7, 30)} | {1: 1, 2: 1}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
