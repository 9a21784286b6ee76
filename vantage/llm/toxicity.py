"""Toxicity scores from a weighted lexicon with exception phrases.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits written for letters become the plain letter, and anything else parts
words. The lexicon holds whole words and word beginnings, each with its log-odds
of standing in a toxic document. Phrases that contain such an entry but are no
sign of toxicity are exceptions, entries of weight 0. An Aho-Corasick automaton
finds all entries in one pass over the text. Where several begin at the same
place the longest decides, so an exception silences the shorter entry inside it.
The sum of weights is divided by a power of the text's length and calibrated to
a probability.

The lexicon is learned from at most ``SAMPLE`` labelled documents. It is small
and sent to all workers; scoring is a narrow map over the documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vantage.llm.corpus import combined, id_remainder, is_held_out, read_table
from vantage.session import work_dir

SAMPLE = 20_000          # labelled documents that the lexicon is learned from, at most
LEAST_DOCS = 8           # toxic documents an entry must stand in
LEAST_WEIGHT = 1.5       # log-odds from which a word counts as toxic
HARMLESS = 0.5           # log-odds up to which a phrase around an entry is an exception
BEGINNINGS = range(4, 11)
MOST_ENTRIES = 50_000
FOLDS, HELD = 5, 0

# Letters that look like a Latin letter, and digits and signs that are written for one.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
FOLDED = str.maketrans(LOOK_ALIKES | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})
PARTING = re.compile(r"[\W_]+")


def folded(text: str) -> str:
    """Words of the folded text, each between single spaces."""
    return f" {PARTING.sub(' ', text.lower().translate(FOLDED)).strip()} "


@dataclass
class Lexicon:
    """Entries with their weights, the power of the length, and the calibration's two numbers."""

    entries: dict[str, float]
    power: float = 0.5
    slope: float = 1.0
    offset: float = 0.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.entries.items():
                self._automaton.add_word(entry, (len(entry), weight))
            self._automaton.make_automaton()
        return self._automaton

    def hits(self, text: str) -> dict[int, tuple[int, float]]:
        """Where in a folded text an entry begins: the length and weight of the longest one."""
        found: dict[int, tuple[int, float]] = {}
        if self.entries:
            for end, (size, weight) in self.automaton().iter(text):
                start = end - size + 1
                if start not in found or found[start][0] < size:
                    found[start] = size, weight
        return found

    def weigh(self, text: str | None) -> tuple[float, int]:
        """The sum of weights in a whole text and its number of words."""
        low = folded(text or "")
        return sum(w for _, w in self.hits(low).values()), low.count(" ") - 1

    def score(self, total: np.ndarray, words: np.ndarray) -> np.ndarray:
        x = total / np.maximum(words, 1) ** self.power
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(x) + self.offset, -30, 30)))

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}


def word_features(text: str) -> set[str]:
    """Each word and its beginnings, marked where a word begins and ends."""
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in BEGINNINGS if len(w) > k}


def phrases_around(lexicon: Lexicon, text: str) -> set[str]:
    """The word of each hit, alone and with the word before or after it."""
    found = set()
    for start, (_, weight) in lexicon.hits(text).items():
        if weight > 0:
            end = text.index(" ", start + 1)
            before, after = text.rfind(" ", 0, start), text.find(" ", end + 1)
            found.add(text[start:end + 1])
            if before >= 0:
                found.add(text[before:end + 1])
            if after > 0:
                found.add(text[start:after + 1])
    return found


def feature_odds(labelled: DataFrame, features, classes: dict[int, int]) -> DataFrame:
    """(feature, toxic_docs, docs, weight) for every feature of the labelled texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic].update(features(folded(text.as_py())))
            if len(seen[0]) > 1_000_000:
                yield rows(seen)
                seen = Counter(), Counter()
        yield rows(seen)

    def rows(seen: tuple[Counter, Counter]) -> pa.RecordBatch:
        names = [*seen[0], *seen[1]]
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([0] * len(seen[0]) + [*seen[1].values()], pa.int64()),
             pa.array([*seen[0].values(), *seen[1].values()], pa.int64())], ["feature", "toxic_docs", "docs"])

    odds = F.log((F.col("toxic_docs") + 0.5) / (classes.get(1, 0) + 1)) - \
        F.log((F.col("docs") - F.col("toxic_docs") + 0.5) / (classes.get(0, 0) + 1))
    return labelled.select("text", "toxic").mapInArrow(count, "feature string, toxic_docs long, docs long") \
        .groupBy("feature").agg(F.sum("toxic_docs").alias("toxic_docs"), F.sum("docs").alias("docs")) \
        .withColumn("weight", odds)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic",
                    most: int = SAMPLE) -> DataFrame:
    """(text, toxic) of about ``most`` labelled documents at most, chosen by a hash of the id; each text once.

    Only the chosen ids, a bounded number, travel to the documents; no text is shuffled to find them.
    The sample is a written table, since learning reads it several times.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("toxic"))
    share = min(1.0, 0.95 * most / max(1, known.count()))
    chosen = known.where(F.shiftrightunsigned(F.xxhash64(id_col), 11) < int(share * (1 << 53)))
    folder = f"{work_dir(docs.sparkSession, 'toxicity')}/labelled"
    docs.select(id_col, "text").where("text is not null") \
        .join(F.broadcast(chosen), id_col).dropDuplicates(["text"]).select("text", "toxic").write.parquet(folder)
    return docs.sparkSession.read.schema("text string, toxic int").parquet(folder)


def fit_lexicon(labelled: DataFrame) -> Lexicon:
    """Learn entries, exceptions and calibration from a bounded table of (text, toxic).

    Without documents of both kinds the lexicon is empty, and every text gets the share of toxic ones.
    """
    classes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if min(classes.get(0, 0), classes.get(1, 0)) == 0:
        share = (classes.get(1, 0) + 0.01) / (sum(classes.values()) + 1)
        return Lexicon({}, offset=float(np.log(share / (1 - share))) if share < 1 else 30.0)
    odds = feature_odds(labelled, word_features, classes)
    chosen = odds.where((F.col("toxic_docs") >= LEAST_DOCS) & (F.col("weight") >= LEAST_WEIGHT)) \
        .orderBy(F.desc(F.col("weight") * F.col("toxic_docs")), "feature").limit(MOST_ENTRIES)
    lexicon = Lexicon({r.feature: float(r.weight) for r in chosen.collect()})
    around = feature_odds(labelled, lambda text: phrases_around(lexicon, text), classes)
    harmless = around.where((F.col("docs") >= LEAST_DOCS) & (F.col("weight") <= HARMLESS)) \
        .orderBy(F.desc("docs"), "feature").limit(MOST_ENTRIES)
    lexicon = Lexicon(lexicon.entries | {r.feature: 0.0 for r in harmless.collect()})
    weighed = weigh_texts(labelled, lexicon).select("toxic", "weighed.*").toPandas()
    return calibrated(lexicon, *(weighed[c].to_numpy(float) for c in ("total", "words", "toxic")))


def calibrated(lexicon: Lexicon, total: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> Lexicon:
    """Choose the power of the length and the logistic curve that fit the labels best."""
    best = (np.inf, lexicon)
    for power in (0.0, 0.25, 0.5, 0.75, 1.0):
        x = np.stack([np.log1p(total / np.maximum(words, 1) ** power), np.ones(len(total))], axis=1)
        beta = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            curve = x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
            beta += np.clip(np.linalg.solve(curve, x.T @ (toxic - p) - 0.01 * beta), -3, 3)
        p = np.clip(1 / (1 + np.exp(-np.clip(x @ beta, -30, 30))), 1e-9, 1 - 1e-9)
        loss = -np.mean(np.where(toxic > 0, np.log(p), np.log(1 - p)))
        if loss < best[0]:
            best = loss, Lexicon(lexicon.entries, power, float(max(beta[0], 0.0)), float(beta[1]))
    return best[1]


def weigh_texts(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``weighed``: the sum of weights, the number of words and the score of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("total double, words long, score double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for texts in batches:
            found = [own.weigh(t.as_py()) for t in combined(texts)]
            total = np.fromiter((t for t, _ in found), float, len(found))
            words = np.fromiter((n for _, n in found), np.int64, len(found))
            yield pa.StructArray.from_arrays([pa.array(total), pa.array(words), pa.array(own.score(total, words))],
                                             ["total", "words", "score"])

    return docs.withColumn("weighed", weigh(F.col(text_col)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with a lexicon learned from labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(id_remainder("doc_id", FOLDS) != HELD)
    scored = weigh_texts(docs, fit_lexicon(labelled_sample(docs, labels)))
    score = F.col("weighed.score")
    return scored.select("doc_id", is_held_out("doc_id", FOLDS, HELD).alias("held_out"), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"), F.col("weighed.total").alias("lexicon_weight"))
