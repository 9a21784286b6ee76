"""Packing: sequences must hold exactly the tokenizers library's ids, cut into powers of two."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vantage.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)


def test_binary_lengths():
    for n in [1, 2, 3, 7, 8, 9, 21, 64, 1000]:
        lengths = packing.binary_lengths(n, 8)
        assert lengths.sum() == n and all(x & (x - 1) == 0 and x <= 8 for x in lengths)
        assert (np.diff(lengths) <= 0).all() and len(set(lengths[lengths < 8])) == (lengths < 8).sum()


def check(rows, texts, vocabulary, longest):
    """Every document's pieces, put together, are its ids and the end mark; texts: by id, repeats in a list."""
    encoder = Tokenizer.from_file(vocabulary)
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.sequence_id):
        assert r.length & (r.length - 1) == 0 and r.length <= longest and len(r.tokens) == 4 * r.length
        if r.start == 0:
            got[r.doc_id].append([])
        assert sum(map(len, got[r.doc_id][-1])) == r.start
        got[r.doc_id][-1].append(np.frombuffer(r.tokens, "<u4").tolist())
    assert len({r.sequence_id for r in rows}) == len(rows)
    want = {i: sorted([*encoder.encode(t or "", add_special_tokens=False).ids, 1] for t in ts) for i, ts in texts.items()}
    assert {i: sorted(sum(pieces, []) for pieces in docs) for i, docs in got.items()} == want


def test_odd_texts(spark, vocabulary):
    """Made-up texts: nulls, repeats, the end token's own string, long runs and a clashing column."""
    texts = {1: [None], 2: [""], 3: ["one two  three\n\n 12345 it's"], 4: ["a<|endoftext|> b", "again"],
             None: ["Ünïcode 漢字 　 é́"], 5: [" " * 400_000 + "x"], 6: ["ab1 " * 9000], 7: ["same"], 8: ["same"]}
    docs = spark.createDataFrame([(t, i, 7) for i, ts in texts.items() for t in ts], "text string, doc_id long, length int")
    check(packing.pack_documents(docs, vocabulary, longest=64).collect(), texts, vocabulary, 64)
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_documents(spark, sf0001, vocabulary, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = packing.pack_documents(docs, vocabulary)
    check(packed.collect(), {r.doc_id: [r.text] for r in docs.collect()}, vocabulary, packing.LONGEST)
    sums = {(r.doc_id, r.start): r for r in packing.document_sequences(spark, sf0001, vocabulary).collect()}
    for r in packed.collect():
        found = sums[r.doc_id, r.start]
        assert (found.ids_crc32, found.length, found.doc_tokens) == (zlib.crc32(r.tokens), r.length, r.doc_tokens)
    packing.write_buckets(packed, str(tmp_path / "buckets"))
    back = spark.read.parquet(str(tmp_path / "buckets"))
    assert back.count() == packed.count() and back.where("octet_length(tokens) <> 4 * length").count() == 0
