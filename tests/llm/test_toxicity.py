"""Toxicity: matching against a plain search, folding, exceptions, odd rows and held-out accuracy."""

from __future__ import annotations

import random

from vantage.llm import toxicity as tox


def test_longest_entry_decides_everywhere():
    rng = random.Random(6)
    entries = {"".join(rng.choice(" ab") for _ in range(rng.randint(1, 5))): float(i) for i in range(40)}
    lexicon = tox.Lexicon(entries)
    for _ in range(200):
        text = "".join(rng.choice(" ab") for _ in range(60))
        plain = {}
        for at in range(len(text)):
            found = [e for e in entries if text.startswith(e, at)]
            if found:
                plain[at] = len(max(found, key=len)), entries[max(found, key=len)]
        assert lexicon.hits(text) == plain


def test_folds_disguised_words_and_spares_exceptions():
    # Rude words made up for the test.
    lexicon = tox.Lexicon({" blorgo ": 3.0, " snark": 2.0, " snarkhunt ": 0.0, " the blorgo prize ": 0.0})
    assert lexicon.weigh("You BL0RG0!") == (3.0, 2)
    assert lexicon.weigh("you blоrgо")[0] == 3.0  # with Cyrillic o
    assert lexicon.weigh("snarking snarkhunt")[0] == 2.0
    assert lexicon.weigh("blorgoth")[0] == 0.0
    assert lexicon.weigh(None) == lexicon.weigh("") == lexicon.weigh("!!")


def test_learns_entries_and_exceptions(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        words = [f"w{rng.randint(0, 300)}" for _ in range(30)]
        bad = i % 4 == 0
        words.insert(rng.randint(0, 30), rng.choice(["zorkish", "zorkling"]) if bad else "zorkfree")
        rows.append((" ".join(words), int(bad)))
    lexicon = tox.fit_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    odd = [(1, "a zorkish day", 1), (1, "a zorkish day", 1), (2, "a zorkfree day", 0), (None, None, 0), (4, "", 0),
           (5, "zorkling " * 50_000, 1)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, weighed int")
    got = tox.weigh_texts(docs, lexicon).collect()
    assert [int(r.weighed.score >= 0.5) for r in got] == [o[2] for o in odd]
    one_kind = tox.fit_lexicon(spark.createDataFrame([("a", 0)], "text string, toxic int"))
    assert tox.weigh_texts(docs, one_kind).first().weighed.score < 0.1
    assert tox.weigh_texts(docs.limit(0), lexicon).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = tox.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.9
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_a_small_share_of_very_many_labels(spark):
    ids = spark.range(30_000_000).withColumnRenamed("id", "doc_id")
    sample = tox.labelled_sample(ids.selectExpr("doc_id", "string(doc_id) AS text"),
                                 ids.selectExpr("doc_id", "int(doc_id % 2) AS toxic"), most=20)
    assert 5 <= sample.count() <= 40
