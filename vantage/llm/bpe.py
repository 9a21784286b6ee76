"""Byte-pair encoding of documents with a published vocabulary, and decoding back.

The vocabulary file is the JSON of a word-level BPE model: a vocabulary, ranked
merges, an end-of-word suffix and added tokens. Each text is composed (NFC),
lower-cased and cut into words, numbers and punctuation runs. A word is encoded
on a *contiguous rank array*: one list holds the ids of its parts and one the
merge rank of every adjacent pair. The lowest rank is found by scanning, its
boundary is deleted and only the two neighbouring ranks are looked up again.
Words are short, so scanning beats any tree. A rare long run of letters is
merged on a heap instead, which gives the same parts in n log n steps.

Words repeat, so each Python worker keeps a bounded table of words already
encoded. The vocabulary (a few megabytes, a fixed file) is sent to the workers
once. Everything is a narrow map over the documents: nothing is shuffled.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from vantage.llm.corpus import combined, read_table

VOCABULARY_FILE = "word_bpe_49k.json"
NO_MERGE = 1 << 60
LONG_WORD = 256          # parts; longer runs are merged on a heap
CACHED_WORDS = 300_000   # per Python worker; the table is emptied when it is full

# The word pattern belongs to the vocabulary file: contractions, letters, single digits, the rest.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACE = regex.compile(r"\p{White_Space}+")
ODD_SPACE = regex.compile("[\x1c-\x1f]")  # split() takes these for white space, the pattern does not


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = itertools.count(256)
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with one vocabulary file, given as its parsed JSON."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self.inner = [vocab.get(s) for s in symbols]
        self.last = [vocab.get(s + self.suffix) for s in symbols]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.added_pattern = regex.compile("|".join(map(regex.escape, self.added))) if self.added else None
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.added.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.known: dict[str, tuple[int, ...]] = {}

    def rank(self, left: int, right: int) -> int:
        found = self.merges.get((left, right))
        return found[0] if found else NO_MERGE

    def merge_word(self, word: str) -> list[int]:
        raw = word.encode("utf-8", "replace")
        parts = [self.inner[b] for b in raw[:-1]] + [self.last[raw[-1]]]
        parts = [p for p in parts if p is not None]
        if len(parts) > LONG_WORD:
            return self.merge_long(parts)
        ranks = [self.rank(a, b) for a, b in zip(parts, parts[1:])]
        while ranks:
            low = min(ranks)
            if low == NO_MERGE:
                break
            i = ranks.index(low)
            parts[i:i + 2] = [self.merges[parts[i], parts[i + 1]][1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = self.rank(parts[i], parts[i + 1])
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a long run: pairs wait on a heap, parts are linked both ways."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(self.rank(a, b), i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        heap = [x for x in heap if x[0] != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if j >= n or parts[i] != a or parts[j] != b:
                continue  # one of the two was merged since
            parts[i], parts[j] = self.merges[a, b][1], -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n:
                    pair = parts[left], parts[after[left]]
                    if pair in self.merges:
                        heapq.heappush(heap, (self.merges[pair][0], left, *pair))
        return [p for p in parts if p != -1]

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of a run without white space."""
        ids = tuple(itertools.chain.from_iterable(map(self.merge_word, WORD.findall(chunk))))
        if len(chunk) <= 64:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[chunk] = ids
        return ids

    def encode_plain(self, text: str, into: array) -> None:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final sigma
        text = text.lower()
        chunks = SPACE.split(text) if ODD_SPACE.search(text) else text.split()
        known = self.known.get
        for chunk in chunks:
            into.extend(known(chunk) or self.encode_chunk(chunk))

    def encode(self, text: str | None, into: array) -> None:
        """Append the ids of ``text``; the strings of added tokens stand for themselves."""
        if not text:
            return
        if self.added_pattern is None or not self.added_pattern.search(text):
            return self.encode_plain(text, into)
        at = 0
        for m in self.added_pattern.finditer(text):
            self.encode_plain(text[at:m.start()], into)
            into.append(self.added[m[0]])
            at = m.end()
        self.encode_plain(text[at:], into)


def read_vocabulary(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``ids_col``, the token ids of every whole text; null and empty texts have none.

    ``vocabulary`` is the path of the vocabulary file on the machine that builds the query. Every
    other column is kept as it is; a column already named ``ids_col`` is replaced.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(spec.value)
        for texts in batches:
            ids, ends = array("i"), [0]
            for text in combined(texts):
                encoder.encode(text.as_py(), ids)
                ends.append(len(ids))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.asarray(ids, np.int32)))

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(tokens: DataFrame, vocabulary: str, ids_col: str = "token_ids",
               text_col: str = "decoded") -> DataFrame:
    """``tokens`` with ``text_col``: the vocabulary strings of the ids, joined by a space.

    The vocabulary names no decoder, so its pieces stay as written, end-of-word marks included. A
    null list gives an empty text; ids outside the vocabulary give empty pieces.
    """
    spec = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*WordEncoder(spec.value).names, ""])
        for lists in batches:
            lists = combined(lists)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            flat = np.where((flat >= 0) & (flat < len(names) - 1), flat, len(names) - 1)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            pieces = pa.ListArray.from_arrays(bounds, names.take(pa.array(flat)))
            yield pc.binary_join(pieces, " ")

    return tokens.withColumn(text_col, decode(F.col(ids_col)))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; return the token count and a digest of ids and decoded text."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, path).drop("text")
    return decode_ids(encoded, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
