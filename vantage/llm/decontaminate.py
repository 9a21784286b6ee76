"""Finding benchmark items in documents by SimHash windows and exact shingle similarity.

A window slides over every document for each size of item. Its 64-bit SimHash is
the majority vote of its word pairs, read off running sums. An item is looked for
by its first and its last words, as many as the largest window size that fits, so
windows and items have equal sizes. Fingerprints are cut into four blocks. If two
differ in at most ``RADIUS`` bits, at least two blocks differ in at most a third of
them each; so tables of all block values that near to an item's find every
fingerprint within the radius. A hit only tells the place. Of all passages around it,
longer and shorter ones too, the one most like the item is verified: its five-word
shingles, weighted by how often they occur, must be similar enough to the item's.

Documents are searched where they lie. The items are the query set: they are sent
to the workers in blocks of at most ``ITEMS_AT_ONCE``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vantage.llm.corpus import combined, read_table
from vantage.llm.words import PLAIN, hash_words, lowered, mixed, text_numbers

SHINGLE = 5              # words
SIMILARITY = 0.8
RADIUS = 11              # differing bits, of 64
BLOCKS = 4               # of 16 bits
GROUP = 64               # item windows held in one mask
ITEMS_AT_ONCE = 20_000
CHUNK = 1 << 12          # words whose windows are looked at together, few enough for the cache
PAIR = np.uint64(0x9E3779B97F4A7C15)
FIELDS = "item_id {item}, similarity double, start_byte long, end_byte long, passage string"

NEAR = np.array([0, *(sum(1 << b for b in bits) for n in range(1, RADIUS // (BLOCKS - 1) + 1)
                      for bits in combinations(range(16), n))], np.uint16)


def window_size(words: int) -> int:
    """The largest size of the scale, a quarter apart, that an item of so many words fills."""
    size = min(words, 8)
    while size >= 8 and int(size * 1.25) <= words:
        size = int(size * 1.25)
    return size


def word_runs(hashes: np.ndarray, width: int) -> list[bytes]:
    """Every run of ``width`` words, in order."""
    if not 0 < width <= len(hashes):
        return []
    return list(map(bytes, np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(hashes, width))))


def shingles(hashes: np.ndarray) -> Counter:
    """The text's runs of five words, or all of its words if it has fewer, with their counts."""
    return Counter(word_runs(hashes, min(SHINGLE, len(hashes))))


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared counts over the larger counts."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared) if shared else 0.0


def best_span(known: Counter, width: int, hashes: np.ndarray, place: int) -> tuple[int, int] | None:
    """(first, end) of the words around ``place`` that are most like an item with the shingles ``known``.

    None if nothing there is similar enough. The best passage begins and ends with shingles of the item,
    as it would be more alike without others at its ends. So only such passages are compared.
    """
    total = known.total()
    reach = int(total / SIMILARITY + 1e-9) + width - 1  # words in the longest passage that is similar enough
    low = max(0, place - reach + 1)
    at, before, seen = [], [], {}
    for i, run in enumerate(word_runs(hashes[low:place + reach], width)):
        if n := known.get(run):
            own = seen.setdefault(run, [])
            before.append(own[-n] if len(own) >= n else -1)  # a passage from there on has the shingle too often
            own.append(len(at))
            at.append(low + i)
    least = SIMILARITY * total - 1e-9
    starts, before = np.array(at, np.int64), np.array(before, np.int64)
    best, span = SIMILARITY - 1e-9, None
    for i in range(len(at) - int(np.ceil(least)) + 1):
        if at[i] > place:
            break
        shared = np.cumsum(before[i:] < i)
        alike = np.where(starts[i:] + width > place, shared / (total + starts[i:] - at[i] + 1 - shared), 0)
        k = int(np.argmax(alike))
        if alike[k] > best:
            best, span = alike[k], (at[i], at[i + k] + width)
    return span


def pair_bits(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the 64 bits of every word with the word before it, with a row of zeros first."""
    before = np.empty_like(hashes)
    before[1:], before[:1] = hashes[:-1], 0
    bits = np.unpackbits(mixed(before * PAIR + hashes).view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(hashes) + 1, 64), np.int16)  # differences stay right when sums wrap around
    np.cumsum(bits, axis=0, dtype=np.int16, out=sums[1:])
    return sums


def window_prints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each run of ``size`` words, from the pairs that lie wholly within it."""
    pairs = max(1, size - 1)
    first = size - pairs
    votes = sums[size:] - sums[first:len(sums) - pairs]
    return np.packbits(votes > pairs // 2, axis=1).view(np.uint64).ravel()


@dataclass
class ItemIndex:
    """For each window size the items' fingerprints, and masks of the items near each block value."""

    ids: list
    words: list[np.ndarray]
    groups: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]
    known: list[Counter]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> ItemIndex:
        found = hash_words(lowered(pa.array(texts, pa.string())), PLAIN)
        words = [found.hashes[a:b] for a, b in zip(found.bounds, found.bounds[1:])]
        sized: dict[int, list[tuple[int, int]]] = {}
        for i, own in enumerate(words):
            size = window_size(len(own))
            for offset in {0, len(own) - size} if size else ():
                print_ = window_prints(pair_bits(own[offset:offset + size]), size)[0]
                sized.setdefault(size, []).append((i, int(print_)))
        groups = []
        for size, entries in sorted(sized.items()):
            for at in range(0, len(entries), GROUP):
                part = entries[at:at + GROUP]
                prints = np.array([p for _, p in part], np.uint64)
                masks = np.zeros((BLOCKS, 1 << 16), np.uint64)
                for k, values in enumerate(prints.view(np.uint16).reshape(-1, BLOCKS)):
                    for block, value in enumerate(values):
                        masks[block, value ^ NEAR] |= np.uint64(1 << k)
                groups.append((size, np.array([i for i, _ in part]), prints, masks))
        return cls(ids, words, groups, [shingles(w) for w in words])

    def hits(self, hashes: np.ndarray, owner: np.ndarray) -> set[tuple[int, int]]:
        """(item, middle word) of every window that lies within the radius of an item's."""
        found = set()
        longest = max((size for size, *_ in self.groups), default=0)
        for start in range(0, len(hashes), CHUNK):
            part = hashes[start:start + CHUNK + longest - 1]
            sums, made = pair_bits(part), {}
            for size, entries, prints, masks in self.groups:
                if len(part) < size:
                    continue
                if size not in made:
                    made = {size: window_prints(sums, size)}
                windows = made[size]
                blocks = windows.view(np.uint16).reshape(-1, BLOCKS)
                once, near = masks[0][blocks[:, 0]], np.uint64(0)
                for block in range(1, BLOCKS):
                    mask = masks[block][blocks[:, block]]
                    near = near | once & mask
                    once |= mask
                at = np.flatnonzero(near)
                close = np.bitwise_count(windows[at, None] ^ prints) <= RADIUS
                for window, k in zip(*np.nonzero(close)):
                    word = start + at[window]
                    if owner[word] == owner[word + size - 1]:
                        found.add((int(entries[k]), int(word + size // 2)))
        return found

    def passages(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, similarity, first byte, end byte) of every verified passage, the best of overlapping ones."""
        words = hash_words(texts, PLAIN)
        owner = text_numbers(words)
        verified = []
        for item, place in self.hits(words.hashes, owner):
            text = owner[place]
            low, high = words.bounds[text], words.bounds[text + 1]
            width = min(SHINGLE, len(self.words[item]))
            if span := best_span(self.known[item], width, words.hashes[low:high], place - low):
                a, b = low + span[0], low + span[1]
                score = similarity(self.known[item], shingles(words.hashes[a:b]))
                verified.append((-score, int(text), item, int(a), int(b)))
        taken: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for score, text, item, a, b in sorted(verified):
            others = taken.setdefault((text, item), [])
            if all(b <= c or a >= d for c, d in others):
                others.append((a, b))
                yield text, item, -score, int(words.starts[a]), int(words.ends[b - 1])


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The passages of documents, of any length, that are at least ``SIMILARITY`` like an item.

    Of overlapping ones the best is returned. Fingerprints may miss a few that are only just similar enough.
    Returns (document id, item_id, similarity, start_byte, end_byte, passage). The span is in the UTF-8
    bytes of the lower-cased text, the passage its text. Case and punctuation don't matter. Null and
    empty texts and items without words match nothing; repeated rows are reported each.
    """
    spark = docs.sparkSession
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (items, item_id_col)))
    fields = f"id {kind}, {FIELDS.format(item=item_kind)}"
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    searched = []
    for part in range(parts):
        own = items.select(F.col(item_id_col).alias("i"), F.col(item_text_col).alias("t")) \
            .where(F.pmod(F.xxhash64("t"), F.lit(parts)) == part).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex.of(own["i"].to_pylist(), own["t"].to_pylist()))
        searched.append(docs.select(id_col, text_col).mapInArrow(searcher(index), fields))
    return reduce(DataFrame.unionAll, searched).withColumnRenamed("id", id_col)


def searcher(index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = lowered(combined(batch.column(1)))
            rows = []
            for text, item, score, a, b in index.value.passages(texts):
                raw = texts[text].as_py().encode()
                rows.append((batch.column(0)[text].as_py(), index.value.ids[item], score, a, b, raw, text))
            offsets = np.append(0, np.cumsum([len((t.as_py() or "").encode()) for t in texts])) if rows else []
            spans = [(i, j, s, int(a - offsets[t]), int(b - offsets[t]), raw) for i, j, s, a, b, raw, t in rows]
            columns = [pa.array([s[0] for s in spans], batch.column(0).type), [s[1] for s in spans],
                       pa.array([s[2] for s in spans], pa.float64()), pa.array([s[3] for s in spans], pa.int64()),
                       pa.array([s[4] for s in spans], pa.int64()),
                       pa.array([raw[a:b].decode("utf-8", "replace") for *_, a, b, raw in spans], pa.string())]
            if spans:
                columns[1] = pa.array(columns[1])
                yield pa.RecordBatch.from_arrays(
                    columns, ["id", "item_id", "similarity", "start_byte", "end_byte", "passage"])

    return search


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the documents that repeats a benchmark item."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
