"""The pipeline: each stage's decisions on planted documents, and the whole run."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents made up for the test, with a planted case for each stage."""
    rng = random.Random(21)
    syllables = {"en": ["the", "ing", "wh", "oo", "sh", "er"], "de": ["sch", "ung", "ei", "ß", "ü", "tz"]}

    def text(lang, n):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))

    rows = [(i, text(lang := "en" if i % 3 else "de", 120), None if i % 10 == 0 else lang, "s") for i in range(60)]
    item, passage = text("en", 30), text("en", 60)
    rows += [(100, "123 456 ...", "en", "s"), (101, None, "en", "s"), (102, "", None, None),
             (103, rows[5][1] + " again", "en", "s"), (104, rows[7][1], "en", None), (104, rows[7][1], "en", None),
             (105, f"{text('en', 90)} {item} {text('en', 90)}", "en", "s"),
             (106, f"{text('en', 80)} {passage} {text('en', 80)}", "en", "s"),
             (107, f"{text('en', 80)} {passage} {text('en', 80)}", "en", "s")]
    root = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, {r[0]: r[1] for r in rows}, passage


def test_stages(spark, folder):
    root, texts, passage = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = [set(texts)]
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
        kept.append({r.doc_id for r in docs.collect()})
        assert docs.count() == len(kept[-1]) or name == "language"
    assert [a - b for a, b in zip(kept, kept[1:])] == [{100, 101, 102}, {103, 104}, set(), {105}]
    left = {r.doc_id: r for r in docs.collect()}
    assert passage in left[106].text and passage not in left[107].text
    assert left[107].n_chars == len(left[107].text) < len(texts[107])
    assert all(left[i].text == texts[i] and left[i].lang for i in range(60))


def test_run(spark, folder, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    for root in (folder[0], sf0001):
        out = pipeline.run(spark, root).collect()
        assert out and all(len(r.token_ids) == r.n_tokens > 0 for r in out)


def test_empty_documents(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder[0]).count() == 0


def test_columns_of_any_name(spark, folder):
    """Documents keep their own columns, whatever the stages call theirs, and their own U+FFFD."""
    root, texts, passage = folder
    own = ["score", "_id", "_text", "n_removed", "others", "id", "lang_pred", "odd.name"]
    docs = spark.read.parquet(f"{root}/documents.parquet").where("doc_id is not null")
    docs = docs.withColumn("text", F.when(F.col("doc_id") == 107, F.concat(F.lit("\ufffd "), "text")).otherwise(F.col("text")))
    for name in own:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    columns = docs.columns
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
    rows = docs.collect()
    assert len(rows) > 50 and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in own)
    cut = next(r.text for r in rows if r.doc_id == 107)
    assert cut.startswith("\ufffd ") and passage not in cut


def test_models_run_once(spark, folder):
    """A filter on a model's result must not make Spark run the model twice."""
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    for stage in (pipeline.identify_language, pipeline.cut_repeated_passages):
        plan = stage(spark, docs, folder[0])._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1
