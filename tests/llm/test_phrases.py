"""Phrase mining, compared with plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from vantage.llm import phrases


@pytest.fixture(autouse=True)
def small_table(monkeypatch):
    monkeypatch.setattr(phrases, "SLOTS_BITS", 16)


def brute_force(docs, least, most=phrases.MOST):
    counts, n = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = Counter()
    for (lang, *words), a in often.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i:i + k])
                inside[part] = max(inside[part], a)
    found = []
    for (lang, *words), a in often.items():
        if 100 * inside[lang, *words] >= 80 * a:
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= most:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return out


def mined(docs, least, **options):
    return sorted(map(tuple, phrases.collocations(*phrases.frequent_phrases(docs, least=least), **options).collect()))


def made_up(seed=3, n=600):
    """Texts invented for the test, with odd spaces, marks at every place, repeated and empty rows."""
    rng = random.Random(seed)
    words = ["New", "york", "é", "of", "the", "漢", "a", "B", "\x00", "x-y", "\xa0"]
    gaps = [" ", " ", " ", "  ", "\t", ".", ", ", "\n", "\x0b", " ? "]
    docs = [("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None, "und"]))
            for _ in range(n)]
    return docs + docs[:50] + [(None, "en"), ("", None), (" .. ", "fr"), ("one long text of many words " * 3000, "en"), ("z" * 3_000_000, "en")]


def test_made_up_texts(spark):
    docs = made_up()
    table = spark.createDataFrame([(t, g, 1, "x") for t, g in docs], "text string, lang string, n int, phrase string").repartition(5)
    want = brute_force(docs, 5, 90)
    assert want and mined(table, 5, most=90) == want


def test_late_phrases(spark):
    """Words that only reach the threshold in the last shard still start their phrases' full cycles."""
    docs = [("p q r s", "en")] * 30 + [("t u v", "en")] * 29 + [("t u", "en")]
    table = spark.createDataFrame(docs, "text string, lang string").coalesce(1)
    assert mined(table, 30) == brute_force(docs, 30)
    assert {r[2] for r in mined(table, 30)} == {"p q r s", "t u"}


def test_shared_places(spark, monkeypatch):
    """A table so small that most phrases share a place costs work, but changes no count."""
    monkeypatch.setattr(phrases, "SLOTS_BITS", 5)
    docs = made_up(5, 200)
    table = spark.createDataFrame(docs, "text string, lang string")
    assert mined(table, 4) == brute_force(docs, 4)


def test_documents(spark, sf001):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, phrases.document_phrases(spark, sf001).collect())) == brute_force(docs, phrases.LEAST)


def test_empty_table(spark):
    assert mined(spark.createDataFrame([], "text string, lang string"), 2) == []
