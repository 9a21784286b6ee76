"""Order MinHash: document fingerprints that follow edit distance.

A text is cut into overlapping k-mers of code points, and each k-mer is numbered
by how often it occurred before, so repeats count. For each of m hash orders the
``TUPLE`` smallest numbered k-mers are selected, put back into the order in which
they stand in the text, and hashed together. Two texts agree in a position when
they share those k-mers *in the same order*; the share of equal positions
therefore falls with edits and with moved passages, where plain MinHash sees
only the set. A fingerprint has a fixed size, whatever the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from vantage.llm.corpus import combined

KMER = 8        # code points
TUPLE = 2       # k-mers hashed together
POSITIONS = 64  # hash orders, each giving four bytes of the fingerprint
BLOCK = 4096    # k-mers looked at together, so a long text needs no more memory

_RNG = np.random.default_rng(20)
FACTORS = _RNG.integers(1 << 20, 1 << 32, (POSITIONS, 1), np.uint64).astype(np.uint32) | np.uint32(1)
MASKS = _RNG.integers(0, 1 << 32, (POSITIONS, 1), np.uint64).astype(np.uint32)
PIN = np.uint32(0xFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered_kmers(text: str, k: int = KMER) -> np.ndarray:
    """A hash for each k-mer together with its occurrence number, in text order.

    A text shorter than ``k`` is one k-mer.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = max(1, len(codes) - k + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(min(k, len(codes))):
        hashes = hashes * np.uint64(0x100000001B3) + codes[i:i + n] + np.uint64(1)
    hashes = mixed(hashes)
    # Sorting (hash, position) packed into one word brings equal k-mers together in text order.
    low = np.uint64((1 << max(1, n.bit_length())) - 1)
    packed = np.sort(hashes & ~low | np.arange(n, dtype=np.uint64))
    first = np.ones(n, bool)
    first[1:] = (packed[1:] ^ packed[:-1]) > low
    at = np.arange(n)
    occurrence = at - np.maximum.accumulate(np.where(first, at, 0))
    numbers = np.empty(n, np.uint64)
    numbers[(packed & low).astype(np.int64)] = occurrence
    return mixed(hashes + numbers * np.uint64(0x9E3779B97F4A7C15))


def fingerprint(text: str | None) -> bytes:
    """The fingerprint of one text; a null counts as empty, and all empty texts are alike."""
    if not text:
        return bytes(4 * POSITIONS)
    kmers = numbered_kmers(text)
    short = (kmers >> np.uint64(32)).astype(np.uint32)
    rows = np.arange(POSITIONS)
    values, places = [], []
    for start in range(0, len(short), BLOCK):
        ranks = (short[start:start + BLOCK] ^ MASKS) * FACTORS
        for _ in range(min(TUPLE, ranks.shape[1])):
            at = ranks.argmin(axis=1)
            values.append(ranks[rows, at])
            places.append(at + start)
            ranks[rows, at] = PIN
    found = np.stack(places, axis=1)
    if found.shape[1] > TUPLE:
        order = np.argsort(np.stack(values, axis=1), axis=1, kind="stable")[:, :TUPLE]
        found = np.take_along_axis(found, order, axis=1)
    found.sort(axis=1)
    hashes = np.zeros(POSITIONS, np.uint64)
    for column in found.T:
        hashes = mixed(hashes * np.uint64(31) + kmers[column])
    return (hashes >> np.uint64(32)).astype(np.uint32).tobytes()


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column: ``{text column: new column}``.

    Equal texts get equal fingerprints. Null and empty texts are alike. Extra columns are kept, a
    column with a new column's name is replaced. A text that was seen a moment ago is not
    fingerprinted again, so rows that carry their neighbour's text cost little more.
    """
    @F.arrow_udf(", ".join(f"f{i} binary" for i in range(len(columns))))
    def fingerprints(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        recent: dict[str | None, bytes] = {}
        for texts in batches:
            out: list[list[bytes]] = [[] for _ in texts]
            for row in zip(*map(combined, texts)):
                now = {}
                for i, text in enumerate(row):
                    text = text.as_py()
                    now[text] = now.get(text) or recent.get(text) or fingerprint(text)
                    out[i].append(now[text])
                recent = now
            yield pa.StructArray.from_arrays([pa.array(x, pa.binary()) for x in out],
                                             [f"f{i}" for i in range(len(out))])

    marked = docs.withColumn("_prints", fingerprints(*map(F.col, columns)))
    named = {new: F.col(f"_prints.f{i}") for i, new in enumerate(columns.values())}
    return marked.withColumns(named).drop("_prints")


def likeness(a: Column, b: Column) -> Column:
    """The share of positions in which two fingerprints agree, from 0 to 1."""
    equal = F.aggregate(F.sequence(F.lit(0), F.lit(POSITIONS - 1)), F.lit(0), lambda n, i: n + F.when(
        F.substring(a, 4 * i + 1, 4) == F.substring(b, 4 * i + 1, 4), 1).otherwise(0))
    return equal / F.lit(float(POSITIONS))
