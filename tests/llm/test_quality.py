"""Quality: statistics against plain counting, the fit, the calibration and held-out accuracy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vantage.llm import quality as q


def test_statistics_against_plain_counting():
    texts = ["The the cat!  A\ncat | 12 é.", "", None, "x", "b b b b a"]
    got = q.text_statistics(pa.array(texts))
    for text, row in zip(texts, got):
        text = text or ""
        raw, words = text.encode(), text.lower().split()
        stats = dict(zip(q.STATISTICS, row))
        assert stats["log_bytes"] == pytest.approx(np.log1p(len(raw)))
        assert stats["log_words"] == pytest.approx(np.log1p(len(words)))
        assert stats["upper"] == pytest.approx(sum(c.isupper() for c in text) / max(1, len(raw)))
        assert stats["wide"] == pytest.approx(sum(b > 127 for b in raw) / max(1, len(raw)))
        assert stats["distinct"] == pytest.approx(len(set(words)) / max(1, len(words)))
        assert stats["same_as_last"] == pytest.approx(sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words)))
        assert stats["most_common"] == pytest.approx(max(Counter(words).values(), default=0) / max(1, len(words)))


def test_pooling_gives_rising_shares():
    good, count = np.array([0, 3, 1, 5, 4, 9]), np.array([4, 5, 5, 6, 8, 9])
    shares = q.pooled(good, count)
    assert np.all(np.diff(shares) >= -1e-12) and shares[1] == shares[2] == pytest.approx(4.5 / 11)


def test_odd_rows(spark):
    rows = [(1, None, 1), (1, "", 0), (None, "good text here.", 1), (3, "bad " * 200_000, 0)]
    docs = spark.createDataFrame(rows, "id long, text string, label int")
    measured = q.add_statistics(docs)
    for labelled in (measured, measured.limit(0)):
        scores = [r.score for r in q.predict_quality(measured, q.fit_quality(labelled)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert q.add_statistics(docs.limit(0)).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = q.document_quality(spark, sf001).join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.93
