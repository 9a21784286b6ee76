"""Hashes of all words in a batch of texts, computed over the raw bytes at once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vantage.llm.corpus import combined, text_bytes

PIECE = 1 << 20  # bytes hashed together; a piece ends between two words
_RNG = np.random.default_rng(7)
BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spaced_table() -> np.ndarray:
    """Byte values for words between white space, A to Z read as a to z; 0 parts words."""
    table = BYTE_VALUES.copy()
    table[65:91] = table[97:123]
    table[[32, *range(9, 14)]] = 0
    return table


def plain_table() -> np.ndarray:
    """Byte values for words of letters and digits; ASCII punctuation and white space part them."""
    table = BYTE_VALUES.copy()
    table[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return table


SPACED, PLAIN = spaced_table(), plain_table()


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.full(n, b % (1 << 64), np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))


@dataclass
class Words:
    """Every word's hash and byte span, and where each text's words begin (one more entry: the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def lowered(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(combined(texts))


def hash_words(texts: pa.Array, table: np.ndarray) -> Words:
    """The words of whole texts under a byte table; a null text has none."""
    raw, bounds = text_bytes(texts)
    found = []
    lo = 0
    while lo < len(raw):
        hi = piece_end(raw, bounds, table, lo)
        values = table[raw[lo:hi]]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = bounds[np.searchsorted(bounds, lo):np.searchsorted(bounds, hi)] - lo
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        if len(starts):
            # A word is a sum of byte values times powers of their place, moved back to place 0.
            up, down = powers(max(PIECE, hi - lo))
            values *= up[:hi - lo]
            hashes = np.add.reduceat(values, starts) * down[starts]
            ends = inside
            ends[:-1] &= ~inside[1:] | begins[1:]
            found.append((mixed(hashes), starts + lo, np.flatnonzero(ends) + lo + 1))
        lo = hi
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def piece_end(raw: np.ndarray, bounds: np.ndarray, table: np.ndarray, lo: int) -> int:
    """The last place up to a piece's size from ``lo`` that is not within a word, or the next one after."""
    hi = lo + PIECE
    while hi < len(raw):
        edge = bounds[np.searchsorted(bounds, hi, side="right") - 1]
        if edge > lo:
            return int(edge)
        parts = np.flatnonzero(table[raw[lo:hi]] == 0)
        if len(parts):
            return lo + int(parts[-1]) + 1
        hi += PIECE
    return len(raw)


def text_numbers(words: Words) -> np.ndarray:
    """For every word, the number of its text in the batch."""
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
