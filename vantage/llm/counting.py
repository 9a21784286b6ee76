"""Counts of 64-bit keys: adding them up in a task and packing them for the shuffle."""

from __future__ import annotations

import numpy as np


def added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    return key[first], np.add.reduceat(count[order], first) if len(key) else count


def counted(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with how often each occurs."""
    key = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
    key.sort()
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    return key[first], np.diff(first, append=len(key))


def packed(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys and counts by byte planes: planes that hardly change compress to nothing."""
    small = np.minimum(counts, 255).astype(np.uint8)
    large = counts[small == 255]
    planes = np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8).T)
    return np.int64(len(keys)).tobytes() + planes.tobytes() + small.tobytes() + large.tobytes()


def unpacked(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int(np.frombuffer(block, np.int64, 1)[0])
    planes = np.frombuffer(block, np.uint8, 8 * n, 8).reshape(8, n)
    counts = np.frombuffer(block, np.uint8, n, 8 + 8 * n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(block[8 + 9 * n:], np.int64)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel(), counts
