"""Order MinHash against a plain version, and how it follows edits and order."""

from __future__ import annotations

import random

import numpy as np

from vantage.llm import order_minhash as omh


def plain_fingerprint(text: str) -> bytes:
    """The same selection by sorting every numbered k-mer for each hash order."""
    kmers = omh.numbered_kmers(text)
    short = (kmers >> np.uint64(32)).astype(np.uint32)
    out = []
    for mask, factor in zip(omh.MASKS[:, 0], omh.FACTORS[:, 0]):
        ranks = (short ^ mask) * factor
        chosen = sorted(sorted(range(len(ranks)), key=lambda i: (ranks[i], i))[:omh.TUPLE])
        h = np.zeros(1, np.uint64)
        for i in chosen:
            h = omh.mixed(h * np.uint64(31) + kmers[i])
        out.append(int(h[0]) >> 32)
    return np.array(out, np.uint32).tobytes()


def share(a: bytes, b: bytes) -> float:
    return float(np.mean(np.frombuffer(a, np.uint32) == np.frombuffer(b, np.uint32)))


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def test_matches_plain_selection():
    rng = random.Random(1)
    for n in (1, 2, 5, 60, 1500):
        text = " ".join(words(rng, n))
        assert omh.fingerprint(text) == plain_fingerprint(text)


def test_numbers_repeated_kmers():
    kmers = omh.numbered_kmers("abcabcabc", 3)
    assert len(set(kmers.tolist())) == 7  # abc, bca and cab come again, with other numbers
    assert kmers[0] == omh.numbered_kmers("abc", 3)[0]


def test_follows_edits_and_order():
    rng = random.Random(2)
    base = words(rng, 800)
    few, many = base[:], base[:]
    for i in rng.sample(range(800), 8):
        few[i] = "changed"
    for i in rng.sample(range(800), 200):
        many[i] = "changed"
    blocks = [base[i:i + 80] for i in range(0, 800, 80)]
    turned = [w for b in reversed(blocks) for w in b]
    own = omh.fingerprint(" ".join(base))
    near = [share(own, omh.fingerprint(" ".join(x))) for x in (base, few, many, words(rng, 800))]
    assert near[0] == 1 and near[0] > near[1] > near[2] > near[3] and near[3] < 0.05
    assert share(own, omh.fingerprint(" ".join(turned))) < 0.75  # the same words in another order


def test_columns_with_odd_rows(spark):
    long_text = "ab cd ef " * 100_000
    rows = [(1, None, ""), (2, "x", "x"), (2, "x", None), (None, long_text, long_text)]
    docs = spark.createDataFrame(rows, "fingerprint long, text string, other string")
    out = omh.add_fingerprints(docs, {"text": "fingerprint", "other": "b"}) \
        .withColumn("near", omh.likeness(omh.F.col("fingerprint"), omh.F.col("b"))).collect()
    assert [r.near for r in out] == [1, 1, 0, 1]
    assert omh.add_fingerprints(docs.limit(0), {"text": "a"}).count() == 0
