"""Encoding against the tokenizers library on the same vocabulary file, and decoding back."""

from __future__ import annotations

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from vantage.llm import bpe


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, bpe.VOCABULARY_FILE)


def made_up_texts(n: int) -> list[str]:
    """Texts made up for the test, with odd characters on purpose."""
    rng = random.Random(3)
    odd = ["'s", "'LL", "I'm", "<|endoftext|>", "<|start", " ", "\n", "\t", "\x1c", "\x1f", "\x85", "\xa0", " ",
           "é", "É", "İ", "ΑΣ", "Σ", "ß", "ǅ", "²", "Ⅷ", "½", "漢字", "한", "하", "🙂", "...", "!?", "0", "42",
           "́", "नि", "‍", "_", "-", "THE", "tion", "zz", "\x00", "﻿", "ﬁ", "K"]
    return ["".join(rng.choice(odd) + " " * (rng.random() < 0.3) for _ in range(rng.randint(0, 40)))
            for _ in range(n)]


def test_same_ids_as_the_library(path):
    library = Tokenizer.from_file(path)
    encoder = bpe.WordEncoder(bpe.read_vocabulary(path))
    long_run = "".join(random.Random(5).choice("abcdeé") for _ in range(3000))
    for text in [*made_up_texts(3000), "", long_run, long_run[:255], long_run[:257], "a" * 5000]:
        ids = array("i")
        encoder.encode(text, ids)
        assert list(ids) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_with_odd_rows(spark, path):
    library = Tokenizer.from_file(path)
    rows = [(1, None, "x"), (2, "", None), (2, "The cat's HAT", "y"), (None, "The cat's HAT", "y"),
            (5, "word " * 20000, "z"), *((10 + i, t, "m") for i, t in enumerate(made_up_texts(50)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    empty = bpe.decode_ids(bpe.encode_texts(docs.limit(0), path), path)
    assert empty.count() == 0
