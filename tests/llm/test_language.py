"""Language identification: held-out accuracy, odd rows and the codes."""

from __future__ import annotations

import numpy as np

from vantage.llm import language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    held = [r for r in rows if r.held_out]
    assert 0.1 < len(held) / len(rows) < 0.3
    assert sum(r.lang == r.lang_pred for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    learned = spark.createDataFrame(
        [("the cat and the hat " * 5, "en"), ("der hund und die katze " * 5, "de"), (None, "de"), ("x", None)],
        "text string, lang string")
    model = language.fit_languages(learned)
    assert model.langs == ["de", "en"]
    long_text = "und der hund " * 200_000
    rows = [(1, None, 0.5), (2, "", 0.5), (3, "12 34 !?", 0.5), (4, long_text, 0.5), (4, long_text, 0.5),
            (None, "the hat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = [(r.doc_id, r.lang_pred, r.ambiguous) for r in language.predict_languages(docs, model).collect()]
    assert got == [(1, "und", False), (2, "und", False), (3, "und", False), (4, "de", False), (4, "de", False),
                   (None, "en", False)]
    nothing = language.fit_languages(learned.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs, nothing).collect()} == {"und"}
    assert language.predict_languages(docs.limit(0), model).count() == 0


def test_codewords_lie_apart():
    for n in (2, 3, 4, 7, 20, 60):
        code = language.codewords(n).astype(int)
        distance = (code.shape[1] - code @ code.T) // 2
        assert distance[np.triu_indices(n, 1)].min() >= (1 if n == 2 else code.shape[1] // 4)
