"""Language identification with error-correcting output codes.

Every learned language has a codeword of bits. For each bit a binary classifier
over hashed character n-grams separates the languages whose word has a 1 there
from those with a 0. A text's bits are decoded to the language whose codeword
lies nearest, with a loss that weighs a bit by how well its classifier works for
that language; so a few wrong bits are corrected. When two codewords lie almost
equally near, the text is marked ambiguous.

The classifiers are log-odds of n-gram frequencies, so one pass that adds up
n-gram counts per language trains all of them on every labelled document. The
counts have a fixed size per language: each task sends one block per language,
the blocks are summed in slices, and only the sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vantage.llm.corpus import combined, id_remainder, is_held_out, read_table

UNDETERMINED = "und"
BUCKETS = 1 << 15        # hashed n-grams of one, two and three letters
SLICES = 8               # the counts of one language are summed in so many parts
PIECE = 1 << 18          # characters handled at once
AMBIGUOUS = 0.55         # score under which two codewords count as equally near
FOLDS, HELD = 5, 0

LETTERS = None


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    global LETTERS
    if LETTERS is None:
        LETTERS = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return LETTERS


def grams(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of whole texts, several texts at a time.

    Yields the texts' numbers, where each one's rows begin (and the end), and per character the
    buckets of the n-grams of one, two and three characters that begin there. A long text comes in
    several pieces. Anything but letters counts as a space; an n-gram must begin with a letter, or
    its bucket is the last one, which no weight belongs to.
    """
    held: list[str] = []
    owners: list[tuple[int, int]] = []
    size = 0
    for i, text in enumerate(texts):
        low = (text or "").lower()
        for at in range(0, len(low), PIECE):
            part = low[max(0, at - 2):at + PIECE]  # n-grams may cross the cut
            held.append(part)
            owners.append((i, len(part) + 1))
            size += len(part) + 1
            if size >= PIECE:
                yield hashed(held, owners)
                held, owners, size = [], [], 0
    if held:
        yield hashed(held, owners)


def hashed(parts: list[str], owners: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer((" ".join(parts) + "   ").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[codes]
    codes = np.where(is_letter, codes, np.uint32(32))
    n = len(codes) - 2
    one = codes[:n] * np.uint32(0x9E3779B1)
    two = (one ^ codes[1:n + 1]) * np.uint32(0x85EBCA77)
    three = (two ^ codes[2:n + 2]) * np.uint32(0xC2B2AE3D)
    ids = np.fromiter((o for o, _ in owners), np.int64, len(owners))
    sizes = np.fromiter((s for _, s in owners), np.int64, len(owners))
    starts = np.cumsum(sizes) - sizes
    buckets = np.stack([one, two, three], axis=1)[:sizes.sum()] >> np.uint32(17)
    kept = is_letter[:len(buckets)].astype(np.int64)
    return ids, np.append(starts, len(buckets)), np.where(kept[:, None] > 0, buckets, BUCKETS)


def language_counts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """N-gram counts per language: rows of (lang, slice, counts), each slice a fixed-size block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for ids, bounds, buckets in grams(t.as_py() for t in batch.column(0)):
                for k, i in enumerate(ids):
                    own = buckets[bounds[k]:bounds[k + 1]].ravel()
                    total = sums.setdefault(langs[i], np.zeros(BUCKETS + 1, np.int64))
                    total += np.bincount(own, minlength=BUCKETS + 1)
        rows = [(lang, s, part.tobytes()) for lang, total in sums.items()
                for s, part in enumerate(np.split(total[:BUCKETS], SLICES))]
        yield pa.RecordBatch.from_pylist([dict(zip(("lang", "slice", "counts"), r)) for r in rows],
                                         schema=schema)

    def add(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS // SLICES, np.int64)
        for part in parts:
            for block in part.column("counts"):
                total += np.frombuffer(block.as_py(), np.int64)
        yield pa.RecordBatch.from_pylist(
            [{"lang": key[0].as_py(), "slice": key[1].as_py(), "counts": total.tobytes()}], schema=schema)

    schema = pa.schema([("lang", pa.string()), ("slice", pa.int32()), ("counts", pa.binary())])
    fields = "lang string, slice int, counts binary"
    counted = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()) \
        .select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")) \
        .mapInArrow(count, fields)
    return counted.groupBy("lang", "slice").applyInArrow(add, fields)


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """A row of ±1 bits for each of ``n`` classes.

    Up to seven classes get every distinct split into two sides; more get the random code, of
    ten bits per doubling of the classes, whose nearest two words are farthest apart.
    """
    if n <= 1:
        return np.ones((n, 1), np.int8)
    if n <= 7:
        sides = [(1, *rest) for rest in product((-1, 1), repeat=n - 1) if -1 in rest]
        return np.array(sides, np.int8).T
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(n)))

    def nearest(code: np.ndarray) -> int:
        distance = (bits - code.astype(np.int32) @ code.T.astype(np.int32)) // 2
        return int(distance[np.triu_indices(n, 1)].min())

    return max((rng.choice(np.array([-1, 1], np.int8), (n, bits)) for _ in range(50)), key=nearest)


@dataclass
class LanguageModel:
    """Languages, their codewords, each bit's n-gram weights and how far a bit counts for a language."""

    langs: list[str]
    code: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    trust: np.ndarray


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train one classifier per code bit on every document that has a text and a language."""
    blocks: dict[str, dict[int, np.ndarray]] = {}
    for r in language_counts(docs, text_col, lang_col).collect():  # a fixed size per language
        blocks.setdefault(r["lang"], {})[r["slice"]] = np.frombuffer(r["counts"], np.int64)
    langs = sorted(blocks)
    code = codewords(len(langs))
    if not langs:
        return LanguageModel([], code, np.zeros((BUCKETS + 1, 1), np.float32), np.ones(1), np.zeros((0, 1)))
    counts = np.stack([np.concatenate([blocks[g][s] for s in range(SLICES)]) for g in langs]) + 0.5
    share = counts / counts.sum(axis=1, keepdims=True)
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    side = [(x.T @ share) / np.maximum(x.sum(axis=0), 1)[:, None] for x in (ones, zeros)]
    weights = np.log(np.maximum(side[0], 1e-12) / np.maximum(side[1], 1e-12)).T
    margin = share @ weights * code          # how clearly a bit comes out right for a language
    scale = np.maximum(np.abs(margin).mean(axis=0), 1e-9)
    trust = np.maximum(margin, 1e-9)
    return LanguageModel(langs, code, np.vstack([weights, np.zeros(len(scale))]).astype(np.float32),
                         scale, trust / trust.sum(axis=1, keepdims=True))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``, judged on each whole text.

    A null text and one without letters give ``und`` with score 0, never ambiguous. So does every
    text when no language was learned. The score is 1 when one codeword is far nearer than the
    next, and 0.5 when two are equally near. Other columns are kept; clashing ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        for texts in batches:
            texts = combined(texts)
            sums = np.zeros((len(texts), m.weights.shape[1]))
            seen = np.zeros(len(texts), np.int64)
            for ids, bounds, buckets in grams(t.as_py() for t in texts):
                found = m.weights[buckets[:, 0]]
                found += m.weights[buckets[:, 1]]
                found += m.weights[buckets[:, 2]]
                np.add.at(sums, ids, np.add.reduceat(found, bounds[:-1], axis=0))
                np.add.at(seen, ids, np.add.reduceat((buckets[:, 0] < BUCKETS).astype(np.int64), bounds[:-1]))
            known = (seen > 0) & bool(m.langs)
            names, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if known.any():
                bits = sums[known] / (3 * seen[known, None]) / m.scale
                loss = np.stack([(np.exp(-np.clip(bits * c, -30, 30)) * t).sum(axis=1)
                                 for c, t in zip(m.code, m.trust)], axis=1)
                names[known] = np.array(m.langs, object)[loss.argmin(axis=1)]
                near = np.sort(loss, axis=1)
                score[known] = near[:, 1] / (near[:, 0] + near[:, 1]) if len(m.langs) > 1 else 1.0
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(score), pa.array(known & (score < AMBIGUOUS))],
                ["lang_pred", "score", "ambiguous"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "ambiguous")]
    # Called nondeterministic, as the optimizer would otherwise judge every text again for a filter.
    judged = docs.select("*", predict.asNondeterministic()(F.col(text_col)).alias("_language"))
    return judged.select(*kept, "_language.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language, learned from the documents outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(id_remainder("doc_id", FOLDS) != HELD))
    judged = predict_languages(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", is_held_out("doc_id", FOLDS, HELD).alias("held_out"),
                         "lang_pred", "score", "ambiguous")
