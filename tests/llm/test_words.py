"""Word hashes against words cut by a regular expression."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from vantage.llm import words


def test_words_and_hashes(monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choice("aAbéÉ1 .\n\t-") for _ in range(rng.randint(0, 90))) for _ in range(400)]
    texts += ["", None, "x" * 500, " ", "a b" * 300]
    for size in (64, 1 << 21):
        monkeypatch.setattr(words, "PIECE", size)
        found = words.hash_words(pa.array(texts), words.SPACED)
        upper = {i: i + 32 for i in range(65, 91)}
        expected = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(upper)) for t in texts]
        assert np.diff(found.bounds).tolist() == [len(x) for x in expected]
        flat = [w for x in expected for w in x]
        by_word = dict(zip(flat, found.hashes.tolist()))
        assert [by_word[w] for w in flat] == found.hashes.tolist()
        assert len(set(by_word.values())) == len(by_word)
        raw = "".join(t or "" for t in texts).encode()
        assert [raw[a:b].decode().translate(upper) for a, b in zip(found.starts, found.ends)] == flat


def test_no_words():
    for texts in ([], [None, ""], ["  "]):
        found = words.hash_words(pa.array(texts, pa.string()), words.PLAIN)
        assert len(found.hashes) == 0 and found.bounds.tolist() == [0] * (len(texts) + 1)
