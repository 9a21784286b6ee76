"""Quality scores: a Gaussian-kernel ridge model of document statistics, calibrated by isotonic regression.

Each whole text is reduced to a few statistics of its characters, words and
lines. Random Fourier features turn a Gaussian kernel over them into a linear
model, so one pass can fit it: every task adds up its part of the normal
equations, the parts are summed in slices, and the driver solves one small
system. A last share of the labelled documents, kept from that fit, calibrates
the ridge scores: they are counted in narrow bins, and pooling adjacent bins
until the share of good documents rises throughout gives the probability.

Only the statistics meet the labels, never the texts, and what reaches the
driver has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vantage.llm.corpus import combined, id_remainder, is_held_out, read_table, text_bytes
from vantage.llm.words import SPACED, hash_words, mixed, text_numbers
from vantage.session import work_dir

FEATURES = 256           # random Fourier features
RIDGE = 1e-3             # per training row
BINS = 1000              # of ridge scores, for the calibration
CALIBRATION_SHARE = 5    # one labelled document in so many calibrates
SLICES = 16              # the normal equations are summed in so many parts
FOLDS, HELD = 4, 2
GOOD = 0.7

UPPER, DIGIT, SIGN, STOP, SHOUT, BLANK, LINE, WIDE = range(8)
CLASSES = np.zeros((256, 8), bool)
CLASSES[65:91, UPPER] = CLASSES[48:58, DIGIT] = CLASSES[128:, WIDE] = True
for kind, signs in ((SIGN, b"#$%&*|<>{}[]=~^_\\/@+`\""), (STOP, b".,;:"), (SHOUT, b"!?"), (BLANK, b" \t\r\n"), (LINE, b"\n")):
    CLASSES[list(signs), kind] = True
STATISTICS = ["log_bytes", "log_words", "word_size", "upper", "digit", "sign", "stop", "shout", "blank", "line",
              "wide", "distinct", "same_as_last", "most_common"]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive values for each text; an empty text gives 0."""
    sums = np.append(0, np.cumsum(values, dtype=np.float64))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each whole text; a null text counts as empty."""
    raw, bounds = text_bytes(texts)
    size = np.diff(bounds).astype(float)
    shares = [per_text(CLASSES[:, k][raw], bounds) / np.maximum(size, 1) for k in range(8)]
    words = hash_words(texts, SPACED)
    n = np.diff(words.bounds).astype(float)
    owner = text_numbers(words)
    same = np.zeros(len(owner), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    # Equal words of a text lie together once sorted by a hash of word and text.
    key = mixed(words.hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    of = owner[order[first]]
    distinct = np.bincount(of, minlength=len(n)).astype(float)
    most = np.zeros(len(n))
    np.maximum.at(most, of, np.diff(first, append=len(key)))
    some = np.maximum(n, 1)
    columns = [np.log1p(size), np.log1p(n), per_text(words.ends - words.starts, words.bounds) / some, *shares,
               distinct / some, per_text(same, words.bounds) / some, most / some]
    return np.stack(columns, axis=1)


def add_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``statistics``, an array in the order of ``STATISTICS``."""
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        texts = combined(texts)
        rows = [text_statistics(texts.slice(i, 1024)) for i in range(0, len(texts), 1024)]
        flat = np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))
        bounds = np.arange(len(flat) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.ravel()))

    return docs.withColumn("statistics", measure(F.col(text_col)))


@dataclass
class QualityModel:
    """Centre and scale of the statistics, the random features, their weights, and the calibration."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.centre) / self.scale, -8, 8)
        z = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([z, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.edges, self.chances)


def rows_of(column: pa.Array) -> np.ndarray:
    return combined(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def summed(rows: DataFrame, part_of, size: int) -> np.ndarray:
    """The sum over all rows of a vector of ``size`` numbers that ``part_of`` gives for a batch."""
    cuts = np.linspace(0, size, min(SLICES, size) + 1).astype(int)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += part_of(rows_of(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)).ravel()
        parts = [{"slice": i, "sums": total[a:b].tobytes()} for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        yield pa.RecordBatch.from_pylist(parts, schema=schema)

    def merge(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(b.as_py()) for part in parts for b in part.column("sums"))
        yield pa.RecordBatch.from_pylist([{"slice": key[0].as_py(), "sums": total.tobytes()}], schema=schema)

    schema = pa.schema([("slice", pa.int32()), ("sums", pa.binary())])
    fields = "slice int, sums binary"
    found = rows.select("statistics", "label").mapInArrow(add_up, fields).groupBy("slice").applyInArrow(merge, fields)
    out = np.zeros(size)
    for r in found.collect():
        out[cuts[r.slice]:cuts[r.slice + 1]] = np.frombuffer(r.sums)
    return out


def pooled(good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Rising shares of good documents: neighbours that fall are pooled until none does."""
    blocks: list[list[float]] = []
    for g, n in zip(good, count):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, n, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g, blocks[-1][1] + n, blocks[-1][2] + k]
    return np.concatenate([np.full(int(k), (g + 0.5) / (n + 1)) for g, n, k in blocks])


def fit_quality(labelled: DataFrame, seed: int = 3) -> QualityModel:
    """Fit on every row of (id, statistics, label), label 0 or 1.

    Without any rows the score is 0.5 for every text.
    """
    width = len(STATISTICS)
    calibrates = F.pmod(F.xxhash64("id"), F.lit(CALIBRATION_SHARE)) == 0
    moments = summed(labelled, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0), (x ** 2).sum(axis=0)]),
                     1 + 2 * width)
    n = max(1.0, moments[0])
    centre = moments[1:1 + width] / n
    scale = np.sqrt(np.maximum(moments[1 + width:] / n - centre ** 2, 0))
    rng = np.random.default_rng(seed)
    model = QualityModel(centre, np.where(scale > 1e-9, scale, 1.0), rng.normal(size=(width, FEATURES)) / np.sqrt(width),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if not moments[0]:
        return model
    size = FEATURES + 1

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.hstack([z.T @ z, (z.T @ y)[:, None]])

    sums = summed(labelled.where(~calibrates), equations, size * (size + 1)).reshape(size, size + 1)
    rows = max(1.0, sums[-1, -2])
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * rows * np.eye(size) / FEATURES, sums[:, -1])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip((model.raw(x) + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
        return np.stack([np.bincount(at, y, BINS), np.bincount(at, minlength=BINS)])

    good, count = summed(labelled.where(calibrates), histogram, 2 * BINS).reshape(2, BINS)
    seen = np.flatnonzero(count)
    if len(seen):
        model.edges, model.chances = (seen + 0.5) / BINS * 2 - 0.5, pooled(good[seen], count[seen])
    return model


def predict_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured``, which has ``statistics``, with ``score``: the chance that a document is good."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(rows_of(statistics)))

    return measured.withColumn("score", score("statistics"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from labels outside the held-out fourth."""
    path = f"{work_dir(spark, 'quality')}/statistics"
    add_statistics(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text").write.parquet(path)
    measured = spark.read.parquet(path)
    labels = read_table(spark, folder, "labels").where(F.col("quality").isin(0, 1)) \
        .where(id_remainder("doc_id", FOLDS) != HELD)
    labelled = measured.join(labels, "doc_id") \
        .select(F.col("doc_id").alias("id"), "statistics", F.col("quality").cast("double").alias("label"))
    scored = predict_quality(measured, fit_quality(labelled))
    return scored.select("doc_id", is_held_out("doc_id", FOLDS, HELD).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
