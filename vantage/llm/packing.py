"""Packing documents into training sequences of power-of-two lengths.

A document of n tokens is cut into pieces whose lengths are powers of two: as many
of the longest length as fit, then one for each binary digit of the rest. Every
piece is a sequence of its own. Sequences of one length form a bucket, and a
training batch takes all its sequences from one bucket, so nothing is padded and no
sequence, and no attention, crosses from one document to another.

Encoding and cutting is one narrow pass over the documents. Nothing is shuffled, and
a document's size only matters to the task that reads it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from vantage.llm.bpe import byte_symbols
from vantage.llm.corpus import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
LONGEST = 2048           # tokens in a sequence, a power of two
END_OF_DOCUMENT = 1
HELD_TOKENS = 1 << 20    # about how many tokens a task returns at once

# How byte-level vocabularies cut a text before merging. Possessive, so that long runs don't backtrack.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

PIECE_NAMES = ["start", "length", "doc_tokens", "tokens"]


class ByteEncoder:
    """Encodes whole texts with a byte-level BPE vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        spec = json.loads(vocabulary)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        byte_of = {symbol: b for b, symbol in enumerate(byte_symbols())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in added}
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.patient: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space by the hundred thousand exceeds the pattern engine's stack
            if self.patient is None:
                self.patient = Tokenizer.from_str(self.vocabulary)
                self.patient.no_truncation()
                self.patient.no_padding()
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)


def binary_lengths(n: int, longest: int = LONGEST) -> np.ndarray:
    """``n`` as a sum of powers of two up to ``longest``, the largest first."""
    rest = n % longest
    digits = [1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if rest >> bit & 1]
    return np.array([longest] * (n // longest) + digits, np.int64)


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = LONGEST, end: int = END_OF_DOCUMENT) -> DataFrame:
    """One row for each sequence: (id, start, length, doc_tokens, tokens, sequence_id).

    A document's tokens are those of its whole text and then ``end``, so a null or empty text is one
    sequence of one token. ``start`` counts the document's tokens before the piece, ``doc_tokens`` all
    of them. ``length`` is a power of two, at most ``longest``, and names the bucket. ``tokens`` holds the ids
    as little-endian unsigned 32-bit numbers. ``vocabulary`` is the path of the vocabulary file on the
    machine that builds the query. Every row of ``docs`` is a document, also if ids are null or repeat;
    its other columns are not kept.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError("the longest sequence must be a power of two")
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(ids: list[pa.Scalar], tokens: list[np.ndarray], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        """The pieces of several documents, in groups that stay far below what one batch can hold."""
        sizes = np.array([len(t) for t in tokens])
        lengths = [binary_lengths(int(n), longest) for n in sizes]
        owner = np.repeat(np.arange(len(sizes)), [len(x) for x in lengths])
        length, flat = np.concatenate(lengths), np.concatenate(tokens).astype("<u4", copy=False)
        ends = np.cumsum(length)
        start = ends - length - (np.cumsum(sizes) - sizes)[owner]
        owners = pa.array([i.as_py() for i in ids], kind)
        step = max(1, (64 * HELD_TOKENS) // longest)
        for a in range(0, len(length), step):
            b = min(a + step, len(length))
            first = ends[a] - length[a]
            offsets = np.append(0, ends[a:b] - first).astype(np.int32) * 4
            data = pa.BinaryArray.from_buffers(
                pa.binary(), b - a, [None, pa.py_buffer(offsets), pa.py_buffer(flat[first:ends[b - 1]])])
            yield pa.RecordBatch.from_arrays(
                [owners.take(pa.array(owner[a:b])), pa.array(start[a:b]), pa.array(length[a:b]),
                 pa.array(sizes[owner[a:b]]), data], ["id", *PIECE_NAMES])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = ByteEncoder(shared.value), np.array([end], np.uint32)
        for batch in batches:
            ids, tokens, held = [], [], 0
            for id_, text in zip(batch.column(0), batch.column(1)):
                ids.append(id_)
                tokens.append(np.concatenate([encoder.encode(text.as_py() or ""), last]))
                held += len(tokens[-1])
                if held >= HELD_TOKENS:
                    yield from cut(ids, tokens, batch.schema.types[0])
                    ids, tokens, held = [], [], 0
            if ids:
                yield from cut(ids, tokens, batch.schema.types[0])

    kind = docs.schema[id_col].dataType.simpleString()
    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(pack, f"id {kind}, start long, length long, doc_tokens long, tokens binary")
    # A piece's number is its task's range plus its place there, so a repeated task numbers alike.
    return packed.select(F.col("id").alias(id_col), *PIECE_NAMES, F.monotonically_increasing_id().alias("sequence_id"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to one folder for each length, from which a loader draws batches of equal rows."""
    sequences.write.partitionBy("length").parquet(path)


def document_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Which tokens of each document lie in which training sequence, with a checksum of their ids."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    packed = pack_documents(read_table(spark, folder, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"))
