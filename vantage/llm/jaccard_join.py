"""Joining near-duplicate documents by the Jaccard similarity of their word n-grams.

1. Each text becomes its set of five-word shingles. Texts with equal sets are
   copies: from here on there is one text for all of them.
2. A MinHash signature labels the text in each of several bands (``TREES``), and
   texts that share a label's prefix are candidates. All prefixes have one length,
   the longest with which pairs at the threshold meet in some band with the target
   probability.
3. Texts that share a prefix hang under the least of them, which makes groups of
   candidates without listing pairs. Only the texts in groups are read again for
   their shingles.
4. Within a group every pair is compared exactly. A large group is cut into
   blocks, and each task compares two blocks. What a task returns is a row for
   each text, its number of links and whom it hangs together with, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vantage.llm.corpus import read_table
from vantage.llm.words import PLAIN, Words, hash_words, lowered, mixed, text_numbers
from vantage.operators.components import connected_components
from vantage.session import work_dir

SHINGLE = 5              # words
SIMILARITY = 0.8
TREES = 16
LONGEST_PREFIX = 8       # MinHash values
RECALL = 0.999           # of pairs exactly at the threshold
TEXTS = 1024             # documents whose shingles are sorted together
BLOCK = 512              # texts compared with each other by one task
SEEN_BITS = 1 << 26      # the filter for the second reading, 8 MB at most

_RNG = np.random.default_rng(31)
FACTORS = _RNG.integers(0, 1 << 32, TREES * LONGEST_PREFIX, np.uint64).astype(np.uint32) | np.uint32(1)
MASKS = _RNG.integers(0, 1 << 32, TREES * LONGEST_PREFIX, np.uint64).astype(np.uint32)
STEP = np.uint64(0x9E3779B97F4A7C15)
PLACES = np.arange(SHINGLE, dtype=np.uint64) * STEP


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix with which a pair of this similarity meets in some tree often enough."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts end to end, sorted within each text, and each text's bounds.

    A text of fewer than five words is one shingle. There may be at most ``TEXTS`` texts.
    """
    h, owner, n = words.hashes, text_numbers(words), len(words.hashes)
    sizes = np.diff(words.bounds)
    sums = np.zeros(n, np.uint64)
    for j in range(min(SHINGLE, n)):
        inside = owner[j:] == owner[:n - j]
        sums[:n - j] += np.where(inside, mixed(h[j:] + PLACES[j]), np.uint64(0))
    whole = np.zeros(n, bool)
    whole[:max(0, n - SHINGLE + 1)] = owner[SHINGLE - 1:] == owner[:max(0, n - SHINGLE + 1)]
    whole[words.bounds[:-1][(sizes > 0) & (sizes < SHINGLE)]] = True
    shift = np.uint64(64 - TEXTS.bit_length())
    keys = mixed(sums[whole]) & np.uint64((1 << int(shift)) - 1) | owner[whole].astype(np.uint64) << shift
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    bounds = np.searchsorted(keys, np.arange(len(sizes) + 1, dtype=np.uint64) << shift)
    return keys & np.uint64((1 << int(shift)) - 1), bounds


def text_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each text's whole shingle set; 0 for a text without words."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(shingles)))
    return np.where(bounds[1:] > bounds[:-1], mixed(sums[bounds[1:]] - sums[bounds[:-1]] + STEP), np.uint64(0))


def tree_prefixes(shingles: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """For each text with words, a hash of its label's prefix in every tree."""
    starts = bounds[:-1][bounds[1:] > bounds[:-1]]
    short = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    prefixes = np.empty((len(starts), TREES), np.uint64)
    for tree in range(TREES):
        label = np.full(len(starts), tree + 1, np.uint64)
        for k in range(tree * LONGEST_PREFIX, tree * LONGEST_PREFIX + length):
            least = np.minimum.reduceat((short ^ MASKS[k]) * FACTORS[k], starts)
            label = mixed(label * STEP + least)
        prefixes[:, tree] = label
    return prefixes


def parts_of(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the shingle sets of their texts, which are in the second column."""
    for start in range(0, batch.num_rows, TEXTS):
        part = batch.slice(start, TEXTS)
        yield part, *shingle_sets(hash_words(lowered(part.column(1)), PLAIN))


def sign_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, prefixes): the hash of each document's shingle set, and its prefix in every tree."""
    length = prefix_length()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shingles, bounds in parts_of(batch):
                labels = tree_prefixes(shingles, bounds, length).view(np.int64)
                ends = np.append(0, np.cumsum(bounds[1:] > bounds[:-1])).astype(np.int32) * TREES
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(text_keys(shingles, bounds).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(labels.ravel()))], ["id", "text", "prefixes"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(sign, f"id {kind}, text long, prefixes array<long>")


def candidate_groups(texts: DataFrame) -> DataFrame:
    """(text, group): texts that share a prefix in some tree, directly or through others."""
    placed = texts.select("text", F.explode("prefixes").alias("prefix"))
    shared = placed.groupBy("prefix").agg(F.min("text").alias("least"), F.max("text").alias("most")) \
        .where("least < most").select("prefix", "least")
    edges = placed.join(shared, "prefix").where("text <> least").select(F.col("text").alias("a"), F.col("least").alias("b"))
    return connected_components(edges).select(F.col("node").alias("text"), F.col("root").alias("group"))


def slot(column: str):
    return F.pmod(F.xxhash64(column), F.lit(SEEN_BITS))


def shingles_of(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(text, shingles) for the documents whose ids are in ``wanted`` (and a few others).

    A filter of fixed size tells most other documents apart where they are read, so the texts need
    not be shuffled. As it fills up, more sets pass than needed, and the later join drops them.
    """
    place = slot("id")
    blocks = wanted.groupBy(F.bitmap_bucket_number(place).alias("block")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    seen = np.zeros((SEEN_BITS >> 15) + 2, object)
    for row in blocks:
        seen[row.block] = bytes(row.bits)
    filled = docs.sparkSession.sparkContext.broadcast(seen)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((len(filled.value), 4096), np.uint8)
        for i, block in enumerate(filled.value):
            if block:
                bits[i] = np.frombuffer(block, np.uint8)
        for batch in batches:
            block, bit = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            passed = bits[block, bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0
            for _, shingles, bounds in parts_of(batch.filter(pa.array(passed))):
                sets = [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(text_keys(shingles, bounds).view(np.int64)), pa.array(sets, pa.binary())],
                    ["text", "shingles"])

    place = slot(id_col)
    return docs.select(id_col, text_col, F.bitmap_bucket_number(place).alias("block"),
                       F.bitmap_bit_position(place).alias("bit")).mapInArrow(collect, "text long, shingles binary")


def linked(left: list[np.ndarray], right: list[np.ndarray] | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each left set, which right sets are similar enough; without ``right``, which later left ones."""
    other = left if right is None else right
    sizes = np.array([len(s) for s in other])
    ends = np.cumsum(sizes)
    kinds, numbers = np.unique(np.concatenate([*other, *(left if right is not None else [])]), return_inverse=True)
    marks = np.zeros(len(kinds), np.int32)
    own = np.split(numbers, np.cumsum([*sizes, *(len(s) for s in left)] if right is not None else sizes)[:-1])
    flat = numbers[:ends[-1]]
    for i, shingles in enumerate(own[len(other):] if right is not None else own):
        first = i + 1 if right is None else 0
        if first == len(other):
            break
        marks[shingles] = 1
        start = ends[first] - sizes[first]
        shared = np.add.reduceat(marks[flat[start:]], ends[first:] - sizes[first:] - start)
        marks[shingles] = 0
        yield i, first + np.flatnonzero(shared >= SIMILARITY * (len(shingles) + sizes[first:] - shared) - 1e-9)


def compare_groups(members: DataFrame) -> DataFrame:
    """(text, root, texts, docs) for every text with links: what it hangs together with, and how many.

    ``members`` has (group, text, copies, shingles). Small groups go to a task together. The blocks of
    a large one are compared two by two, so a text may get several rows.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int"))
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(
        F.least(i, "block").alias("low"), F.greatest(i, "block").alias("high")))
    together = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.col("group"))
    dealt = placed.withColumn("pair", F.explode(others)).select(
        together.alias("task"), (F.col("blocks") > 1).alias("large"), "pair.low", "pair.high", "group", "text",
        "copies", "block", "shingles")

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = key[2].as_py(), key[3].as_py()
        rows = pa.Table.from_batches(batches).to_pandas().drop_duplicates(["group", "text"])
        out = []
        for _, group in rows.groupby("group", sort=False):
            sets = [np.frombuffer(s, np.uint64) for s in group.shingles]
            side = (group.block == high).to_numpy() if low != high else np.zeros(len(group), bool)
            first, second = np.flatnonzero(~side), np.flatnonzero(side)
            copies, texts = group.copies.to_numpy(), group.text.to_numpy()
            roots = np.arange(len(group))
            counts = np.zeros((2, len(group)), np.int64)

            def root(i: int) -> int:
                while roots[i] != i:
                    roots[i] = i = roots[roots[i]]
                return i

            if low != high and not (len(first) and len(second)):
                continue
            other = first if low == high else second
            for i, found in linked([sets[k] for k in first], None if low == high else [sets[k] for k in second]):
                i, found = first[i], other[found]
                counts[0, i] += len(found)
                counts[0, found] += 1
                counts[1, i] += copies[found].sum()
                counts[1, found] += copies[i]
                for k in {root(int(j)) for j in found}:
                    roots[k] = root(int(i))
            kept = np.flatnonzero(counts[0])
            out += [(int(texts[i]), int(texts[root(int(i))]), *map(int, counts[:, i])) for i in kept]
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["text", "root", "texts", "docs"])

    return dealt.groupBy("task", "large", "low", "high").applyInArrow(compare, "text long, root long, texts long, docs long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the class of near duplicates that it belongs to.

    Returns (id, class_id, n_links, n_texts, n_copies). Documents are linked when their shingle sets
    have a Jaccard similarity of at least ``SIMILARITY``; a class is what links connect, and is named
    by its least id. ``n_links`` counts the other documents a document is linked to, ``n_texts`` the
    different texts among them, ``n_copies`` the documents with the same shingles, itself included.
    Null and empty texts and those without words are copies of each other. Repeated rows each keep a
    row; a class without any id has a null name.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    sign_texts(docs, id_col, text_col).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    signed.groupBy("text").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                               F.first("prefixes").alias("prefixes")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    candidate_groups(texts).join(texts.drop("prefixes"), "text").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    sets = shingles_of(docs, groups, id_col, text_col)
    compare_groups(groups.join(sets, "text").select("group", "text", "copies", "shingles")) \
        .write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = connected_components(links.select(F.col("text").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("text").agg(F.sum("texts").alias("n_texts"), F.sum("docs").alias("docs"))
    classed = texts.drop("prefixes").join(counts, "text", "left") \
        .join(roots.withColumnRenamed("node", "text"), "text", "left") \
        .withColumn("root", F.coalesce("root", "text"))
    names = classed.groupBy("root").agg(F.min("id").alias("class_id"))
    classed = classed.join(names, "root").select(
        "text", "class_id", (F.coalesce("docs", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("n_texts", F.lit(0)).alias("n_texts"), F.col("copies").alias("n_copies"))
    return signed.select(F.col("id").alias(id_col), "text").join(classed, "text").drop("text")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
