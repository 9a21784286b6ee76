"""Mining phrases whose words occur together more often than apart, by dynamic itemset counting.

The corpus is dealt to a few shards, which are scanned in turn, again and again. All words
are counted from the first scan on. A longer phrase joins in as soon as its first words and
its last words, each one word shorter, have occurred often enough so far; so lengths are
counted side by side instead of one after the other. A phrase leaves after one full cycle of
shards, and then its count is exact. The scans end when nothing is left to count.

What the tasks must know is when each phrase reached the threshold. They get this as a table of
fixed size, indexed by a hash. Where two phrases share a place, the earlier one counts, so some
phrases join in that need not. They cost work and change no count, as everything follows the
same table at every step.

Phrases are told apart by 62-bit hashes until the last step, which reads the texts of the frequent
ones. Counts travel in sorted blocks and every step's result is a written table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vantage.llm.corpus import read_table, text_bytes
from vantage.llm.counting import added_up, counted, packed, unpacked
from vantage.llm.words import SPACED, Words, hash_words, mixed, text_numbers
from vantage.session import work_dir

LONGEST = 4              # words
LEAST = 30               # occurrences
SHARDS = 4
SLOTS_BITS = 24          # places in the table of reached phrases, a byte each
FILTER_BITS = 27         # places in the filter of frequent phrases, a bit each
BUCKET = 1 << 20         # words of the corpus for each block of counts
HELD = 1 << 20           # phrases counted together in a task
TEXT_BYTES = 1 << 21     # bytes of text hashed together
NEVER = 255
FIRST_TEXTS = 16         # one text in so many is searched first for the words of frequent phrases
CONTAINED = 80           # per cent of a phrase's occurrences within one longer phrase
MOST = 2000              # phrases reported for each language
NO_LANGUAGE = "und"

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
WORD_BYTES = np.where(BREAKS, np.uint64(0), SPACED)
STEP = np.uint64(0x9E3779B97F4A7C15)
LENGTH_BITS = np.uint64(3)


def parts_of(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Words, np.ndarray]]:
    """Slices of a batch (text, lang) with their bytes, words, and the hash of every word in its language.

    A word's last place in the tuple's final array is followed by a 0 wherever a piece or a text ends, so
    that array is longer than the words; ``at`` gives each word's place in it.
    """
    sizes = np.cumsum([0, *(len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(0))])
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + TEXT_BYTES, side="right")) - 1)
        part = batch.slice(start, end - start)
        start = end
        raw, bounds = text_bytes(part.column(0))
        words = hash_words(part.column(0), WORD_BYTES)
        if not len(words.hashes):
            continue
        langs = part.column(1).dictionary_encode()
        salts = np.array([int.from_bytes(x.as_py().encode()[:64], "little") % (1 << 64) for x in langs.dictionary], np.uint64)
        owner = text_numbers(words)
        hashes = mixed(words.hashes ^ mixed(salts + STEP)[langs.indices.to_numpy()][owner]) | np.uint64(1)
        breaks = np.append(0, np.cumsum(BREAKS[raw]))
        apart = (breaks[words.starts[1:]] != breaks[words.starts[:-1]]) | (owner[1:] != owner[:-1])
        at = np.arange(len(hashes)) + np.append(0, np.cumsum(apart))
        spaced = np.zeros(at[-1] + 2, np.uint64)
        spaced[at] = hashes
        yield part, raw, owner, words, spaced, at


class Table:
    """Bytes on their way to the workers: mostly alike, so they are sent compressed."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    def __getstate__(self) -> bytes:
        return zlib.compress(self.cells.tobytes(), 1)

    def __setstate__(self, state: bytes) -> None:
        self.cells = np.frombuffer(zlib.decompress(state), np.uint8)


def marked(slots: DataFrame, size: int) -> np.ndarray:
    """A bit for each of ``size`` places, set for those in the column ``slot``: what the driver gets is bounded."""
    place = F.col("slot") + 1  # Spark's bitmaps number their places from 1
    blocks = slots.groupBy(F.bitmap_bucket_number(place).alias("block")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(max(size, 1 << 15) >> 3, np.uint8)
    for row in blocks:
        start = (row.block - 1) << 12
        bits[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def slot_of(keys: np.ndarray, reached: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(65 - len(reached).bit_length())).astype(np.int64)


def phrase_keys(words: np.ndarray, reached: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the places of phrases that join in at some step, their keys, and that step.

    ``words`` has hashes, with a 0 between pieces. ``reached`` says from which step on a phrase may be part of
    longer ones. A key's lowest bits hold the phrase's length less one.
    """
    places = np.flatnonzero(words)
    sums = words[places]
    joined = np.zeros(len(places), np.uint8)
    for length in range(1, LONGEST + 1):
        keys = mixed(sums * STEP) & ~LENGTH_BITS | np.uint64(length - 1)
        yield places, keys, joined
        if length == LONGEST or not len(places):
            return
        since = np.maximum(reached[slot_of(keys, reached)], joined)  # a shared place may be older than its phrase
        follows = (places[1:] == places[:-1] + 1) & (since[1:] < NEVER) & (since[:-1] < NEVER)
        first = np.flatnonzero(follows)
        joined = np.maximum(since[first], since[first + 1])
        places = places[first]
        sums = mixed(sums[first]) + words[places + length]


def deal_words(docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as word hashes, (shard, lang, n, words), for the scans."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            for part, _, owner, _, spaced, at in parts_of(batch):
                langs = part.column(1).dictionary_encode()
                group = langs.indices.to_numpy().astype(np.int64) * SHARDS + (np.arange(part.num_rows) + turn) % SHARDS
                turn += part.num_rows
                # Breaks go with the word before them.
                own = np.repeat(group[owner], np.diff(at, append=len(spaced)))
                rows = []
                for g in np.unique(own):
                    words = spaced[own == g]
                    rows.append((int(g % SHARDS), langs.dictionary[int(g // SHARDS)].as_py(),
                                 int(np.count_nonzero(words)), words.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.int64(), pa.binary()))],
                    ["shard", "lang", "n", "words"])

    docs.mapInArrow(deal, "shard int, lang string, n long, words binary").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema("lang string, n long, words binary, shard int").parquet(folder)


BLOCK = "joined int, bucket int, counts binary"
STEP_RESULT = f"{BLOCK}, slots array<long>"


def count_shard(words: DataFrame, step: int, reached, buckets: int) -> DataFrame:
    """Blocks of counts for the phrases that are being counted at this step: (joined, bucket, counts)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        fresh: dict[int, list[np.ndarray]] = {}
        waiting = 0

        def settle() -> None:
            for since, keys in fresh.items():
                sums = held.setdefault(since, [])
                sums.append(counted(keys))
                if len(sums) > 1 and len(sums[-1][0]) * 4 > len(sums[0][0]):
                    held[since] = [added_up(*map(list, zip(*sums)))]
            fresh.clear()

        for batch in batches:
            for row in batch.column(0):
                for _, keys, joined in phrase_keys(np.frombuffer(row.as_buffer(), np.uint64), reached.value.cells):
                    for since in range(max(0, step - SHARDS + 1), step + 1):
                        own = keys[joined == since]
                        if len(own):
                            fresh.setdefault(since, []).append(own)
                            waiting += len(own)
                if waiting >= HELD:
                    settle()
                    waiting = 0
        settle()
        for since, sums in held.items():
            keys, counts = added_up(*map(list, zip(*sums)))
            bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            for a, b in zip(cuts, np.append(cuts[1:], len(keys))):
                yield pa.RecordBatch.from_pydict({
                    "joined": pa.array([since], pa.int32()), "bucket": pa.array([bucket[a]], pa.int32()),
                    "counts": pa.array([packed(keys[a:b], counts[a:b])], pa.binary())})

    return words.where(F.col("shard") == step % SHARDS).select("words").mapInArrow(count, BLOCK)


def add_blocks(blocks: DataFrame, reached, least: int) -> DataFrame:
    """The sum of each bucket's blocks, and the ``slots`` where phrases have just become frequent.

    The longest phrases are part of no other, so they need no place in the table.
    """
    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            parts = [unpacked(b.as_py()) for b in batch.column("counts")]
            keys, counts = added_up([keys, *(p[0] for p in parts)], [counts, *(p[1] for p in parts)])
        often = keys[counts >= least]
        slots = slot_of(often[often & LENGTH_BITS < LONGEST - 1], reached.value.cells)
        slots = np.unique(slots[reached.value.cells[slots] == NEVER])
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()),
             pa.array([packed(keys, counts)], pa.binary()), pa.array([slots], pa.list_(pa.int64()))],
            ["joined", "bucket", "counts", "slots"])

    return blocks.groupBy("joined", "bucket").applyInArrow(add, STEP_RESULT)


def count_phrases(words: DataFrame, n_words: int, least: int, folder: str) -> tuple[DataFrame, np.ndarray]:
    """(key, f) of every phrase with at least ``least`` occurrences, and the final table of reached phrases."""
    spark = words.sparkSession
    buckets = n_words // BUCKET + 1
    reached = np.full(1 << SLOTS_BITS, NEVER, np.uint8)
    step, last, finished = 0, SHARDS - 1, []
    while step <= last:
        shared = spark.sparkContext.broadcast(Table(reached))
        blocks = count_shard(words, step, shared, buckets)
        if step:
            blocks = blocks.union(now.where(F.col("joined") > step - SHARDS).drop("slots"))
        add_blocks(blocks, shared, least).write.parquet(f"{folder}/{step}")
        now = spark.read.schema(STEP_RESULT).parquet(f"{folder}/{step}")
        finished.append(now.where(F.col("joined") == step - SHARDS + 1).select("counts"))
        found = marked(now.select(F.explode("slots").alias("slot")), len(reached))
        step += 1
        if found.any():
            new = np.unpackbits(found, bitorder="little")[:len(reached)] > 0
            reached = np.where(new & (reached == NEVER), np.uint8(step), reached)
            last = step + SHARDS - 1
        shared.destroy()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                keys, counts = unpacked(block.as_py())
                often = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(counts[often])], ["key", "f"])

    done = finished[0]
    for more in finished[1:]:
        done = done.union(more)
    return done.mapInArrow(listed, "key long, f long"), reached


def filter_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each key in the filter of frequent phrases."""
    return ((keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64),
            (keys >> np.uint64(8) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64))


def phrase_texts(docs: DataFrame, reached: np.ndarray, counts: DataFrame) -> DataFrame:
    """(key, lang, phrase) of the phrases in ``counts``, and a few others; words are joined by a space."""
    places = F.array(F.shiftrightunsigned("key", 64 - FILTER_BITS),
                     F.shiftrightunsigned("key", 8).bitwiseAND((1 << FILTER_BITS) - 1))
    frequent = marked(counts.select(F.explode(places).alias("slot")), 1 << FILTER_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(Table(reached))
    kept = docs.sparkSession.sparkContext.broadcast(Table(frequent))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in batches:
            for part, raw, owner, words, spaced, at in parts_of(batch):
                word_at = np.zeros(len(spaced), np.int64)
                word_at[at] = np.arange(len(at))
                keys, first = [], []
                for places, own, _ in phrase_keys(spaced, shared.value.cells):
                    often = np.full(len(own), True)
                    for place in filter_places(own):
                        often &= kept.value.cells[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0
                    places, own = places[often], own[often]
                    own, index = np.unique(own, return_index=True)
                    keys.append(own)
                    first.append(word_at[places[index]])
                keys, first = np.concatenate(keys), np.concatenate(first)
                new = ~np.isin(keys, known)
                keys, first = keys[new], first[new]
                known = np.concatenate([known, keys])
                whole, langs = raw.tobytes(), part.column(1)
                phrases = [b" ".join(whole[words.starts[i]:words.ends[i]] for i in range(w, w + int(k & LENGTH_BITS) + 1))
                           .lower().decode() for k, w in zip(keys, first)]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), langs.take(pa.array(owner[first])),
                                                  pa.array(phrases, pa.string())], ["key", "lang", "phrase"])

    return docs.mapInArrow(read, "key long, lang string, phrase string")


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, f) of all phrases of up to four words that occur often, and (lang, n) of all words.

    Words are parted by spaces and tabs; phrases don't cross line ends or the marks . , ; : ! ? A to Z count
    as a to z. Each language is counted on its own; a null one is ``und``. Null and empty texts have no words.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")
    docs = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"))
    words = deal_words(docs, f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    n_words = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts, reached = count_phrases(words, n_words, least, f"{folder}/steps")
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # Nearly all frequent phrases are in a few of the texts; all texts are only searched for the others.
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(FIRST_TEXTS)) == 0)
    phrase_texts(some, reached, counts).write.parquet(f"{folder}/texts/1")
    found = spark.read.parquet(f"{folder}/texts/1")
    phrase_texts(docs, reached, counts.join(found, "key", "left_anti")).write.parquet(f"{folder}/texts/2")
    texts = found.union(spark.read.parquet(f"{folder}/texts/2")).groupBy("key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
    counts.join(texts, "key").select("lang", "phrase", ((F.col("key").bitwiseAND(3)) + 1).cast("int").alias("length"), "f") \
        .write.parquet(f"{folder}/frequent")
    return spark.read.parquet(f"{folder}/frequent"), totals


def words_of(phrase: str, first, length):
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def collocations(frequent: DataFrame, totals: DataFrame, most: int = MOST, contained: int = CONTAINED) -> DataFrame:
    """The phrases of two words and more that hold together best: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times is cut after each of its words; ``l`` and ``r`` count the two sides, and the
    score is twice a million times a / (l + r), rounded down, at the cut where it is lowest. A phrase is left
    out if one longer phrase holds ``contained`` per cent of its occurrences. The ``most`` best of each language are
    returned; ties go to the more frequent phrase, then to the first by its bytes. ``n`` counts all words.
    """
    long_ones = frequent.where("length > 1")
    spans = [(i, size) for size in range(2, LONGEST) for i in range(1, LONGEST - size + 2)]
    inside = long_ones.where("length > 2").select("lang", "f", F.explode(F.array_compact(F.array(*(
        F.when((F.col("length") > size) & (F.col("length") >= i + size - 1), words_of("phrase", i, size))
        for i, size in spans)))).alias("phrase"))
    largest = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    wide = "decimal(38,0)"
    kept = long_ones.join(largest, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (F.col("longer").cast(wide) * 100 < F.col("f").cast(wide) * contained))
    cut = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"),
                      "length") \
        .withColumn("left", words_of("phrase", F.lit(1), F.col("k"))) \
        .withColumn("right", words_of("phrase", F.col("k") + 1, F.col("length") - F.col("k")))
    side = frequent.select("lang", "phrase", "f")
    cut = cut.join(side.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"]) \
        .join(side.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]) \
        .withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(totals, "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language in all documents."""
    return collocations(*frequent_phrases(read_table(spark, folder, "documents")))
