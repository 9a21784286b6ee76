"""The corpus preparation pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage
before it kept, and returns a DataFrame. ``run`` writes each stage's result as
Parquet to the shared work folder and reads it back for the next, so a lost
executor costs a stage at most. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from vantage.llm import bpe, decontaminate, jaccard_join, language, suffix_dedup
from vantage.llm.corpus import read_table
from vantage.session import work_dir


# Stands for a replacement character that a text has itself; no text holds these noncharacters in a row.
OWN_MARK = "\U0010fffe\U000efffe\U0010ffff"


def folded(docs: DataFrame, *own: str) -> DataFrame:
    """The named columns, and all others in one column ``others``: whatever they are called, no name clashes."""
    others = [F.col(f"`{c}`").alias(c) for c in docs.columns if c not in own]
    return docs.select(*own, F.struct(F.lit(True).alias(""), *others).alias("others"))


def unfolded(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(c) if c in docs.columns and c != "others" else F.col("others").getField(c).alias(c)
                         for c in columns))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or two languages equally near.

    The languages are learned from the documents that name theirs. A document without a language
    gets the predicted one; one that has a language keeps it.
    """
    judged = language.predict_languages(folded(docs, "text", "lang"), language.fit_languages(docs))
    kept = judged.where((F.col("lang_pred") != language.UNDETERMINED) & ~F.col("ambiguous"))
    return unfolded(kept.select("text", F.coalesce("lang", "lang_pred").alias("lang"), "others"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the least id.

    Of rows that repeat id and text one stays. A class without ids keeps a row for each text.
    """
    classes = jaccard_join.near_duplicates(docs.select("doc_id", "text"))
    no_id = F.lit(-(1 << 63))
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))) \
        .select(F.coalesce("doc_id", no_id).alias("id")).distinct()
    left = folded(docs, "doc_id", "text").withColumn("id", F.coalesce("doc_id", no_id)).join(kept, "id", "left_semi") \
        .withColumn("hash", F.xxhash64("text")).dropDuplicates(["id", "hash"])
    return unfolded(left.select("doc_id", "text", "others"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document already has; drop what is left blank.

    What a cut leaves of a divided character goes as well, and ``n_chars`` is counted anew.
    """
    left = suffix_dedup.remove_repeats(folded(docs, "doc_id", "text"))
    marked = F.replace(F.col("kept_bytes").cast("string"), F.lit("\ufffd"), F.lit(OWN_MARK))
    whole = F.replace(F.make_valid_utf8(marked), F.lit("\ufffd"), F.lit(""))
    rest = F.replace(whole, F.lit(OWN_MARK), F.lit("\ufffd"))
    left = left.withColumn("text", F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text"))) \
        .where(F.col("text").rlike(r"(?U)\S"))
    counted = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unfolded(left.select("doc_id", "text", "others"), docs.columns).withColumn("n_chars", counted)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, docs.doc_id.eqNullSafe(found.doc_id), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text, with their number."""
    encoded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
