"""What the corpus operators share: reading documents, hold-out groups and Arrow text access."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(id_col: str, groups: int) -> Column:
    """CRC-32 of the id written in decimal, modulo ``groups``: a repeatable split of documents."""
    return F.crc32(F.col(id_col).cast("string")) % groups


def is_held_out(id_col: str, groups: int, held: int) -> Column:
    """Whether the document belongs to the held-out group; a null id never does."""
    return F.coalesce(id_remainder(id_col, groups) == held, F.lit(False))


def combined(col: pa.Array | pa.ChunkedArray) -> pa.Array:
    return col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and its len + 1 offsets; a null is empty."""
    texts = combined(texts)
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or
                                pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and len(texts) \
        else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]
