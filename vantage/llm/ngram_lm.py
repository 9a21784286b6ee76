"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Counts of words and word pairs are quantised on a logarithmic scale, and an
n-gram of level q is put into a Bloom filter q times, with the levels 1 to q.
Probing level after level until one is missing gives the count back: a false
positive can only add a level, and rarely more than one. The filter takes about
a byte per training token instead of the n-grams themselves, so it is sent to
every worker, and texts are scored where they lie.

It grows with the corpus and holds every n-gram. A filter of more than ``max_bytes``
is not sent to the workers: the texts' n-grams then go to the segments of the filter
that hold them, and the answers come back to the texts. Texts are read as often as with
a small filter, and the scores are the same.

A plain unigram score beside it uses exact counts. The most frequent words are
sent to the workers as a table of at most ``TABLE_WORDS`` entries; the few other
occurrences are joined with the counts in Spark. Words are known by 64-bit
hashes throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vantage.llm.corpus import is_held_out, read_table, text_bytes
from vantage.llm.counting import added_up, counted, packed, unpacked
from vantage.llm.words import SPACED, hash_words, mixed
from vantage.session import work_dir

END = np.uint64(0x5851F42D4C957F2D)       # the token that ends each text and precedes the next
PAIR = np.uint64(0xD6E8FEB86659FD93)
LEVEL = 0xA0761D6478BD642F
PROBES = 4
STEPS = 2                                 # quantisation levels for each doubling of a count
BITS_PER_TOKEN = 8
MAX_BYTES = 1 << 27                       # of a filter that is sent; each Python worker has its own copy
SEGMENT_TOKENS = 1 << 21                  # training tokens to a filter segment
TABLE_WORDS = 1 << 20
PORTION = 1 << 22                         # bytes of text that a task works on at once
HELD_NGRAMS = 1 << 22                     # n-grams a task gathers before it adds up equal ones
PAIR_WEIGHT = 200.0                       # pseudo-count with which the unigram model smooths word pairs
FOLDS, HELD = 7, 2


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and where each text's tokens begin."""
    words = hash_words(texts, SPACED)
    n = len(words.bounds) - 1
    bounds = words.bounds + np.arange(n + 1)
    tokens = np.full(bounds[-1], END)
    inner = np.ones(len(tokens), bool)
    inner[bounds[1:] - 1] = False
    tokens[inner] = words.hashes
    return tokens, bounds


def portions(batch: pa.RecordBatch, text: int = 0) -> Iterator[pa.RecordBatch]:
    """Slices with up to ``PORTION`` bytes in column ``text``, or with a single longer text.

    A batch has a fixed number of rows, and the hashes of all its words take many times the memory of the text.
    """
    bounds = text_bytes(batch.column(text))[1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + PORTION, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def gathered(batches: Iterator[pa.RecordBatch], keys_of) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts of the keys in a task's texts, added up whenever enough have come together."""
    keys: list[np.ndarray] = []
    size = 0
    for part in (part for batch in batches for part in portions(batch)):
        keys.append(keys_of(*tokens_of(part.column(0))))
        size += len(keys[-1])
        if size >= HELD_NGRAMS:
            found, keys, size = counted(keys), [], 0
            yield found
    yield counted(keys)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each token occurs in all texts, a token being its signed 64-bit hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in gathered(batches, lambda tokens, bounds: tokens):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word long, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class FilterPiece:
    """Quantised counts of the n-grams in one range of hashes, in segments of bits."""

    bits: np.ndarray
    shift: int       # an n-gram's segment is its hash shifted right so far
    size: int        # bits in a segment
    first: int       # number of the first segment

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Levels of the counts, by probing one after the other; 0 for an n-gram that is not held here.

        Equal keys are probed once: the frequent ones, which have many levels, repeat most.
        """
        keys, back = np.unique(keys, return_inverse=True)
        levels = np.zeros(len(keys), np.uint8)
        start = (keys >> np.uint64(self.shift)).astype(np.int64) * self.size if self.shift < 64 \
            else np.zeros(len(keys), np.int64)
        start -= self.first * self.size
        active = np.flatnonzero((start >= 0) & (start < 8 * len(self.bits)))
        level = 0
        while len(active):
            level += 1
            hashes = level_hashes(keys[active], level)
            for probe in range(PROBES):
                at = start[active] + probe_place(hashes, probe, self.size)
                there = self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0
                active, hashes = active[there], hashes[there]
            levels[active] = level
        return levels[back]


@dataclass
class CountFilter:
    """Quantised n-gram counts: a table of segments, and how many of them make a piece."""

    segments: DataFrame
    shift: int
    size: int
    number: int      # of segments
    at_once: int     # segments in a piece

    @property
    def n_pieces(self) -> int:
        return -(-self.number // self.at_once)

    def pieces(self) -> Iterator[FilterPiece]:
        """The pieces by range of hashes, each read when it is asked for."""
        for first in range(0, self.number, self.at_once):
            end = min(first + self.at_once, self.number)
            bits = np.zeros((end - first) * self.size // 8, np.uint8)
            for row in self.segments.where(F.col("segment").between(first, end - 1)).toLocalIterator():
                at = (row.segment - first) * self.size // 8
                bits[at:at + self.size // 8] = np.frombuffer(row.block, np.uint8)
            yield FilterPiece(bits, self.shift, self.size, first)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimated counts; 0 for an n-gram that is not held."""
        return middle_count(sum(piece.levels(keys) for piece in self.pieces()))


def level_hashes(keys: np.ndarray, level: int) -> np.ndarray:
    return mixed(keys + np.uint64(level * LEVEL % (1 << 64)))


def probe_place(hashes: np.ndarray, probe: int, size: int) -> np.ndarray:
    """Bit number within a segment: two halves of one hash give all probes of a level."""
    step = (hashes & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    place = ((hashes >> np.uint64(32)) + np.uint64(probe) * step) & np.uint64(0xFFFFFFFF)
    return (place * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def count_levels(counts: np.ndarray) -> np.ndarray:
    """Level 1 for a single occurrence, then ``STEPS`` more for each doubling."""
    return 1 + np.floor(STEPS * np.log2(counts) + 1e-9).astype(np.int64)


def middle_count(levels: np.ndarray) -> np.ndarray:
    """The mean of the whole counts that share a level; 0 for level 0."""
    level = np.arange(256)
    low = np.ceil(2.0 ** ((level - 1) / STEPS) - 1e-9)
    middle = (low + np.maximum(low, np.ceil(2.0 ** (level / STEPS) - 1e-9) - 1)) / 2
    return np.where(level > 0, middle, 0.0)[levels]


def fit_filter(docs: DataFrame, n_tokens: int, text_col: str = "text", max_bytes: int = MAX_BYTES) -> CountFilter:
    """Hold the counts of all words and adjacent word pairs of ``docs``, which has ``n_tokens`` tokens.

    Tasks add up their own n-grams first and send them as packed blocks, one for each range of
    hashes. A range's counts meet in one task, which writes that segment of the filter.
    """
    power = max(0, int(np.ceil(np.log2(max(1, n_tokens) / SEGMENT_TOKENS))))
    size = max(64, -(-n_tokens * BITS_PER_TOKEN // (1 << power)) + 7 & ~7)
    shift = 64 - power

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in gathered(batches, ngrams):
            cuts = np.searchsorted(keys, np.arange(1, 1 << power, dtype=np.uint64) << np.uint64(shift)) \
                if power else []
            for i, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))):
                if len(k):
                    yield pa.RecordBatch.from_pylist([{"segment": i, "block": packed(k, c)}], schema=schema)

    def hold(key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [unpacked(b.as_py()) for batch in blocks for b in batch.column("block")]
        keys, counts = added_up(*map(list, zip(*parts)))
        levels = count_levels(counts)
        bits = np.zeros(size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            hashes = level_hashes(keys[levels >= level], level)
            for probe in range(PROBES):
                bits[probe_place(hashes, probe, size)] = True
        block = np.packbits(bits, bitorder="little").tobytes()
        yield pa.RecordBatch.from_pylist([{"segment": key[0].as_py(), "block": block}], schema=schema)

    schema = pa.schema([("segment", pa.int32()), ("block", pa.binary())])
    fields = "segment int, block binary"
    path = f"{work_dir(docs.sparkSession, 'ngram-filter')}/segments"
    docs.select(text_col).mapInArrow(count, fields).groupBy("segment").applyInArrow(hold, fields).write.parquet(path)
    return CountFilter(docs.sparkSession.read.parquet(path), shift, size, 1 << power, max(1, max_bytes * 8 // size))


def pair_keys(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; a text's first token follows an end token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = END
    return mixed(before * PAIR + tokens)


def ngrams(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The keys of all tokens, then those of each token with the one before it."""
    return np.concatenate([mixed(tokens), pair_keys(tokens, bounds)])


@dataclass
class WordTable:
    """Exact counts of the most frequent words, found by the top bits of their hashes."""

    words: np.ndarray
    counts: np.ndarray
    heads: np.ndarray
    bits: int

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray) -> WordTable:
        order = np.argsort(words)
        words = words[order]
        bits = max(1, len(words).bit_length())
        heads = np.searchsorted(words, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        return cls(np.append(words, np.uint64(0xFFFFFFFFFFFFFFFF)), np.append(counts[order], 0), heads, bits)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """The tokens' counts, 0 for words outside the table."""
        at = self.heads[(tokens >> np.uint64(64 - self.bits)).astype(np.int64)]
        behind = np.flatnonzero(self.words[at] < tokens)
        while len(behind):
            at[behind] += 1
            behind = behind[self.words[at[behind]] < tokens[behind]]
        return np.where(self.words[at] == tokens, self.counts[at], 0)


def frequent_words(counts: DataFrame, most: int = TABLE_WORDS) -> tuple[WordTable, bool]:
    """The table of the words that occur at least so often that ``most`` of them suffice; whether it is whole."""
    level = F.floor(F.log2("n") * 8).cast("int").alias("level")
    sizes = sorted(((r.level, r["count"]) for r in counts.groupBy(level).count().collect()), reverse=True)
    kept, cut = 0, None
    for found, n in sizes:
        if kept + n > most:
            break
        kept, cut = kept + n, found
    chosen = counts.where(level >= F.lit(1 << 30 if cut is None else cut)).toArrow()
    table = WordTable.of(chosen["word"].to_numpy().view(np.uint64), chosen["n"].to_numpy())
    return table, kept == sum(n for _, n in sizes)


def pair_scores(levels: np.ndarray, bounds: np.ndarray, vocabulary: int) -> np.ndarray:
    """Each text's log10 probability under the word-pair model, from the levels of its n-grams."""
    single, pairs = middle_count(levels)
    before = np.empty_like(single)
    before[1:] = single[:-1]
    before[bounds[:-1]] = single[bounds[1:] - 1]  # the end token, which also ends the text
    pairs = np.minimum(pairs, np.minimum(single, before))
    alone = (single + 1) / vocabulary
    return np.add.reduceat(np.log10((pairs + PAIR_WEIGHT * alone) / (before + PAIR_WEIGHT)), bounds[:-1])


def looked_up_scores(texts: DataFrame, held: CountFilter, vocabulary: int) -> DataFrame:
    """(id, twin, score) for each different (id, twin, text), without sending the filter to the workers.

    The texts of a portion form a part, which asks each segment once for the n-grams that they share with it.
    One task answers what is asked of a segment, and the answers meet the part's texts again.
    """
    spark = texts.sparkSession
    path = f"{work_dir(spark, 'ngram-levels')}/asked"
    kind, shift, size = texts.schema["id"].dataType.simpleString(), held.shift, held.size

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "segment", "keys", "id", "twin", "text"]
        for batch in batches:
            for part in portions(batch, 2):
                # The rows are written once, so a part's number only has to be unique.
                number = uuid4().int >> 65
                keys = np.unique(ngrams(*tokens_of(part.column(2))))
                segments, firsts = np.unique(keys >> np.uint64(shift), return_index=True)
                asked = pa.array([block.tobytes() for block in np.split(keys, firsts[1:])], pa.binary())
                n, m = part.num_rows, len(segments)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, number)), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()),
                                                  *part.columns], names)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(m, number)), pa.array(segments.astype(np.int32)), asked,
                                                  *(pa.nulls(m, column.type) for column in part.columns)], names)

    def answer(key: tuple[pa.Scalar, ...], asked: pa.Table, segment: pa.Table) -> pa.Table:
        questions = [np.frombuffer(keys.as_py(), np.uint64) for keys in asked["keys"]]
        keys = np.concatenate([*questions, np.zeros(0, np.uint64)])
        levels = np.zeros(len(keys), np.uint8)
        if len(keys) and segment.num_rows:
            bits = np.frombuffer(segment["block"][0].as_py(), np.uint8)
            levels = FilterPiece(bits, shift, size, key[0].as_py()).levels(keys)
        ends = np.cumsum([0, *map(len, questions)])
        return pa.table([asked["part"], asked["segment"], pa.array([levels[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())],
                        ["part", "segment", "levels"])

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, bounds = tokens_of(own["text"].combine_chunks())
        # Segments are ranges of keys, so their answers follow each other like the sorted keys.
        answers = answers.sort_by("segment")
        levels = np.frombuffer(b"".join(answers["levels"].to_pylist()), np.uint8)
        back = np.unique(ngrams(tokens, bounds), return_inverse=True)[1]
        return pa.table([own["id"], own["twin"], pa.array(pair_scores(levels[back].reshape(2, -1), bounds, vocabulary))],
                        ["id", "twin", "score"])

    texts.mapInArrow(ask, f"part long, segment int, keys binary, id {kind}, twin long, text string").write.parquet(path)
    written = spark.read.parquet(path)
    answers = written.where("segment IS NOT NULL").select("part", "segment", "keys").groupBy("segment") \
        .cogroup(held.segments.groupBy("segment")).applyInArrow(answer, "part long, segment int, levels binary")
    scores = written.where("segment IS NULL").select("part", "id", "twin", "text").groupBy("part") \
        .cogroup(answers.groupBy("part")).applyInArrow(score, f"id {kind}, twin long, score double")
    return scores.groupBy("id", "twin").agg(F.first("score").alias("score"))


def score_texts(docs: DataFrame, counts: DataFrame, held: CountFilter, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text under the unigram and the word-pair model.

    Returns the id, ``n_tokens``, ``n_known`` (tokens with a count), ``train_tokens``, ``base_score``
    (add-one unigrams over exact ``counts``) and ``score``: each word's probability after the word
    before it, from the filter's counts, smoothed with the unigram model by a pseudo-count. A null or
    empty text is its end token. Repeated and null ids keep a row each.
    """
    spark = docs.sparkSession
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table, whole = frequent_words(counts)
    vocabulary = total + distinct + 1
    norm = np.log10(vocabulary)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("twin"), F.col(text_col).alias("text"))
    too_large = held.n_pieces > 1
    model = spark.sparkContext.broadcast((table, None if too_large else next(held.pieces())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, piece = model.value
        for batch in batches:
            for part in portions(batch, 2):
                tokens, bounds = tokens_of(part.column(2))
                exact = table.find(tokens)
                base = np.where(exact > 0, np.log10(exact + 1) - norm, 0.0 if not whole else -norm)
                chance = pair_scores(piece.levels(ngrams(tokens, bounds)).reshape(2, -1), bounds, vocabulary) if piece \
                    else np.zeros(part.num_rows)
                open_words = tokens.view(np.int64)[exact == 0] if not whole else np.zeros(0, np.int64)
                missing = np.add.reduceat((exact == 0).astype(np.int64), bounds[:-1])
                ends = np.append(0, np.cumsum(missing) if not whole else np.zeros(len(missing)))
                sizes = np.diff(bounds)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(sizes), pa.array(sizes - missing),
                    pa.array(np.add.reduceat(base, bounds[:-1])), pa.array(chance),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(open_words))],
                    ["id", "twin", "n_tokens", "known", "base", "score", "open"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = texts.mapInArrow(
        score, f"id {kind}, twin long, n_tokens long, known long, base double, score double, open array<long>")
    if not whole:
        path = f"{work_dir(spark, 'scores')}/scored"
        scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
        scored = spark.read.parquet(path)
        asked = scored.select("row", F.explode("open").alias("word")).join(counts, "word", "left")
        n = F.coalesce("n", F.lit(0))
        rest = asked.groupBy("row").agg(F.sum(F.log10(n + 1) - float(norm)).alias("rest"),
                                        F.sum((n > 0).cast("long")).alias("found"))
        scored = scored.drop("open").join(rest, "row", "left") \
            .withColumn("base", F.col("base") + F.coalesce("rest", F.lit(0.0))) \
            .withColumn("known", F.col("known") + F.coalesce("found", F.lit(0)))
    if too_large:
        looked_up = looked_up_scores(texts, held, vocabulary).select(F.col("id").alias("_id"), F.col("twin").alias("_twin"), F.col("score").alias("_score"))
        scored = scored.join(looked_up, F.col("id").eqNullSafe(F.col("_id")) & (F.col("twin") == F.col("_twin"))) \
            .withColumn("score", F.col("_score"))
    return scored.select(F.col("id").alias(id_col), "n_tokens", F.col("known").alias("n_known"),
                         F.lit(int(total)).alias("train_tokens"), F.col("base").alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of the documents outside the held-out seventh."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = is_held_out("doc_id", FOLDS, HELD)
    train = docs.where(~held_out)
    path = f"{work_dir(spark, 'word-counts')}/counts"
    count_words(train).write.parquet(path)
    counts = spark.read.parquet(path)
    n_tokens = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    scores = score_texts(docs, counts, fit_filter(train, n_tokens))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
