"""Removing long byte strings that occur earlier in the corpus, with suffix arrays.

A byte goes when a string of ``WIDTH`` bytes around it also starts earlier: in a
document with a smaller id, or before in the same document. The strings are
compared by suffix arrays over bounded parts of the corpus:

1. Every string of ``WIDTH`` bytes has an anchor, the 32 bytes in it with the least
   hash, so equal strings have equal anchors. One pass marks in a bit set which
   anchors occur twice. Most text has none and is never shuffled.
2. Stretches of strings with a repeated anchor are sent to that anchor's bucket.
   Equal stretches of one task are sent once: the later ones are removed there.
3. A bucket sorts the suffixes of its stretches in two stages. Only suffixes that
   are smaller than their successors are sorted directly. The others follow from
   them by scanning the buckets of first bytes in order. Neighbours with a common
   prefix of ``WIDTH`` bytes are equal strings, and all but the earliest are marked.
4. The marked spans of a document are merged and cut out of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vantage.llm.corpus import combined, read_table, text_bytes
from vantage.llm.counting import added_up, counted, packed, unpacked
from vantage.llm.words import mixed

WIDTH = 100              # bytes of a string that may occur once only
ANCHOR = 32              # bytes; long enough that unrelated text does not share it
PIECE = 1 << 18          # bytes whose anchors are found together
TEXTS = 2048             # documents whose equal stretches are sent once
BUCKET = 1 << 21         # bytes of corpus for each bucket of stretches
MAX_BITS = 1 << 31       # of the bit set of repeated anchors
RANGES = 64              # of anchors, each counted by one task
LOW = np.uint64(0xFFFFFFFF)
STEP = np.uint64(0x9E3779B97F4A7C15)


def words_at(raw: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from every position on as one number; zeros follow the end."""
    padded = np.append(raw, np.zeros(WIDTH + 16, np.uint8)).tobytes()
    return np.ndarray((len(raw) + WIDTH + 8,), f"{order}u8", padded, strides=(1,)).astype(np.uint64)


def stretches(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, strings, anchor): runs of strings with the same anchor, by their starts in ``raw``."""
    found = []
    for lo in range(0, len(raw), PIECE):
        part = raw[lo:lo + PIECE + WIDTH - 1]
        if len(part) < WIDTH:
            break
        eight = words_at(part)
        count = len(part) - ANCHOR + 1
        hashes = np.zeros(count, np.uint64)
        for k in range(0, ANCHOR, 8):
            hashes = (hashes ^ hashes >> np.uint64(29)) * STEP + eight[k:k + count]
        hashes = mixed(hashes)
        least = hashes & ~LOW | np.arange(len(hashes), dtype=np.uint64)
        size, full = 1, WIDTH - ANCHOR + 1
        while size < full:  # the least of twice as many, until the whole string is covered
            step = min(size, full - size)
            least = np.minimum(least[:len(least) - step], least[step:])
            size += step
        place = (least & LOW).astype(np.int64)
        owner = np.searchsorted(bounds, np.arange(lo, lo + len(place)), side="right") - 1
        at = np.flatnonzero(np.arange(lo + WIDTH, lo + WIDTH + len(place)) <= bounds[owner + 1])
        if not len(at):
            continue
        place, owner = place[at], owner[at]
        first = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(at) != 1) | (np.diff(owner) != 0)))
        found.append((owner[first], at[first] + lo, np.diff(first, append=len(at)),
                      mixed(hashes[place[first]])))  # least hashes are all small: spread them again
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_anchors(docs: DataFrame, bits: int) -> np.ndarray:
    """A bit for each value of an anchor's first ``bits`` bits: whether anchors with it occur twice."""
    ranges = min(RANGES, 1 << max(0, bits - 3))
    width = (1 << bits) // ranges
    shift = np.uint64(64 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                held.append(stretches(*text_bytes(batch.column(0).slice(start, TEXTS)))[3] >> shift)
            if sum(map(len, held)) > 1 << 22:
                yield blocks(*counted(held))
                held = []
        yield blocks(*counted(held))

    def blocks(slots: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        cuts = np.searchsorted(slots, np.arange(1, ranges, dtype=np.uint64) * np.uint64(width))
        rows = [{"range": i, "block": packed(s, np.minimum(c, 2))} for i, (s, c) in
                enumerate(zip(np.split(slots, cuts), np.split(counts, cuts))) if len(s)]
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def mark(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [unpacked(b.as_py()) for part in parts for b in part.column("block")]
        slots, counts = added_up(*map(list, zip(*found)))
        marks = np.zeros(width, bool)
        marks[(slots[counts > 1] - np.uint64(key[0].as_py() * width)).astype(np.int64)] = True
        yield pa.RecordBatch.from_pylist(
            [{"range": key[0].as_py(), "block": np.packbits(marks, bitorder="little").tobytes()}], schema=schema)

    schema = pa.schema([("range", pa.int32()), ("block", pa.binary())])
    fields = "range int, block binary"
    out = np.zeros((1 << bits) // 8, np.uint8)
    for r in docs.select("text").mapInArrow(count, fields).groupBy("range").applyInArrow(mark, fields).collect():
        out[r.range * width // 8:(r.range + 1) * width // 8] = np.frombuffer(r.block, np.uint8)
    return out


def cut_out(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of each span as one value."""
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[at])])


def direct_order(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The positions ``at`` in the order of the ``WIDTH`` bytes that follow, by eight bytes at a time.

    Ties go on to the next eight bytes, unless all that follows is the same.
    """
    whole = np.zeros(len(at), np.uint64)
    for k in range(0, WIDTH, 8):
        whole = mixed(whole * STEP + words[at + k])
    order = np.argsort(words[at], kind="stable")
    at, whole = at[order], whole[order]
    group = np.cumsum(np.append(0, words[at[1:]] != words[at[:-1]])) if len(at) else at
    open_ = np.arange(len(at))
    for k in range(8, WIDTH, 8):
        if not len(open_):
            break
        own = group[open_]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        same = np.minimum.reduceat(whole[open_], first) == np.maximum.reduceat(whole[open_], first)
        open_ = open_[np.repeat(~same, np.diff(first, append=len(own)))]
        own, next_ = group[open_], words[at[open_] + k]
        order = np.lexsort((next_, own))
        at[open_], whole[open_] = at[open_][order], whole[open_][order]
        next_ = next_[order]
        # Groups keep their numbers apart: a group's number is the place where it begins.
        starts = np.append(True, (own[1:] != own[:-1]) | (next_[1:] != next_[:-1]))[:len(own)]
        group[open_] = np.maximum.accumulate(np.where(starts, open_, 0)) + len(at)
    return at


def suffix_order(raw: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted positions of ``raw`` in the order of the ``WIDTH`` bytes that follow them.

    Two stages: suffixes smaller than their successors are sorted directly; each other one comes right
    after its successor has, when the buckets of first bytes are scanned in order.
    """
    n = len(raw)
    text = np.append(raw, np.uint8(0))
    change = np.flatnonzero(text[1:] != text[:-1])
    nearest = np.append(change, n)[np.searchsorted(change, np.arange(n + 1))]
    falls = np.append(text, np.uint8(0))[nearest] > np.append(text, np.uint8(0))[nearest + 1]
    member = np.zeros(n + 2, bool)
    member[wanted] = True
    edge = wanted
    while len(edge):  # a falling suffix needs its successor to follow from
        edge = edge[falls[edge]] + 1
        edge = edge[~member[edge]]
        member[edge] = True
    direct = direct_order(words_at(raw, ">"), np.flatnonzero(member[:n + 1] & ~falls))
    cuts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """Put the predecessors that follow from ``found`` into their buckets; return those of this bucket."""
        out.append(found)
        before = found[found > 0] - 1
        before = before[member[before] & falls[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        bytes_, starts = np.unique(first, return_index=True)
        own = before[:0]
        for b, part in zip(bytes_, np.split(before, starts[1:])):
            if b == byte:
                own = part
            else:
                waiting[b].append(part)
        return own

    for byte in range(256):
        found = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(found):
            found = induce(found, byte)
        if cuts[byte] < cuts[byte + 1]:
            induce(direct[cuts[byte]:cuts[byte + 1]], byte)
    order = np.concatenate(out) if out else wanted
    asked = np.zeros(n + 2, bool)
    asked[wanted] = True
    return order[asked[order]]


def earlier_strings(raw: np.ndarray, wanted: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each wanted position, whether its string also begins at one of lower rank."""
    place = np.zeros(len(raw) + 1, np.int64)
    place[wanted] = np.arange(len(wanted))
    order = suffix_order(raw, wanted)
    words = words_at(raw)
    same = np.arange(1, len(order))
    for k in [*range(0, WIDTH - 8, 8), WIDTH - 8]:  # the common prefix of neighbours, eight bytes at a time
        same = same[words[order[same] + k] == words[order[same - 1] + k]]
    first = np.ones(len(order), bool)
    first[same] = False
    starts = np.flatnonzero(first)
    ranks = rank[place[order]]
    least = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(order))) if len(starts) else ranks
    out = np.zeros(len(wanted), bool)
    out[place[order]] = ranks > least
    return out


def document_order(id_: np.ndarray, twin: np.ndarray) -> np.ndarray:
    """Numbers that order rows by document."""
    order = np.lexsort((twin, id_))
    new = np.append(False, (np.diff(id_[order]) != 0) | (np.diff(twin[order]) != 0))
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new[:len(order)])
    return out


SPAN = "id long, twin long, start long, size long"
SPAN_NAMES = ["id", "twin", "start", "size"]


def repeated_spans(docs: DataFrame, n_bytes: int) -> DataFrame:
    """(id, twin, start, size): spans of documents (id, twin, text) whose strings all begin earlier too."""
    bits = int(min(np.log2(MAX_BITS), max(16, np.ceil(np.log2(max(1, n_bytes) / 4)))))
    marks = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, bits))
    buckets = -(-n_bytes // BUCKET) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                raw, bounds = text_bytes(part.column(2))
                owner, start, strings, anchor = stretches(raw, bounds)
                slot = (anchor >> np.uint64(64 - bits)).astype(np.int64)
                kept = marks.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0
                id_, twin = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                document = document_order(id_, twin)
                once = np.zeros(len(document), bool)  # repeated rows are one document, not copies of each other
                once[np.unique(document, return_index=True)[1]] = True
                kept &= once[owner]
                owner, start, strings, anchor = owner[kept], start[kept], strings[kept], anchor[kept]
                texts = cut_out(raw, start, strings + WIDTH - 1)
                # Of equal stretches only the first goes on with its bytes.
                order = np.lexsort((start, document[owner]))
                kinds = texts.take(pa.array(order)).dictionary_encode().indices.to_numpy()
                _, first = np.unique(kinds, return_index=True)
                later = np.ones(len(order), bool)
                later[order[first]] = False
                # Those already removed may go to any bucket: a passage on many pages fills none.
                bucket = np.where(later, mixed((start + at).astype(np.uint64)), anchor) % np.uint64(buckets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.astype(np.int32)), pa.array(id_[owner]),
                     pa.array(twin[owner]), pa.array(start - bounds[owner]), pa.array(strings + WIDTH - 1),
                     pa.compute.if_else(pa.array(later), pa.scalar(None, pa.binary()), texts)],
                    ["bucket", *SPAN_NAMES, "bytes"])

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        gone = table.filter(pa.compute.is_null(table["bytes"])).select(SPAN_NAMES)
        yield from gone.combine_chunks().to_batches()
        table = table.filter(pa.compute.is_valid(table["bytes"])).combine_chunks()
        if not table.num_rows:
            return
        raw, bounds = text_bytes(combined(table["bytes"]))
        id_, twin, start, size = (table[c].to_numpy() for c in SPAN_NAMES)
        strings = size - WIDTH + 1
        row = np.repeat(np.arange(len(size)), strings)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        rank = document_order(id_, twin)[row] << 36 | start[row] + inner
        found = np.flatnonzero(earlier_strings(raw, bounds[row] + inner, rank))
        first = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(row[found]) != 0))[:len(found)])
        own = found[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(id_[row[own]]), pa.array(twin[row[own]]), pa.array(start[row[own]] + inner[own]),
             pa.array(np.diff(first, append=len(found)) + WIDTH - 1)], SPAN_NAMES)

    sent = docs.select("id", "twin", "text").mapInArrow(send, f"bucket int, {SPAN}, bytes binary")
    return sent.groupBy("bucket").applyInArrow(compare, SPAN)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept_bytes`` (binary), ``n_removed`` and ``n_spans``: what is left of each text.

    ``id_col`` must be a whole number. Strings are judged on the texts as they came, so overlapping
    repeats all go. Null and empty texts leave nothing. A null id comes before all others. Rows that
    repeat both id and text are one document: each is returned with the same result. What is left of
    a character that was cut in two stays as it is; other columns are kept, clashing ones replaced.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    new = ("kept_bytes", "n_removed", "n_spans")
    keyed = docs.drop(*new).withColumn("_id", F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))) \
        .withColumn("_twin", F.xxhash64(text_col))
    spans = repeated_spans(keyed.select(F.col("_id").alias("id"), F.col("_twin").alias("twin"),
                                        F.coalesce(text_col, F.lit("")).alias("text")), size)
    spans = spans.groupBy(F.col("id").alias("_id"), F.col("twin").alias("_twin")) \
        .agg(F.collect_list("start").alias("_starts"), F.collect_list("size").alias("_sizes"))

    @F.arrow_udf("kept_bytes binary, n_removed long, n_spans long")
    def remove(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = []
        for text, start, length in zip(combined(texts), combined(starts), combined(sizes)):
            raw = (text.as_py() or "").encode()
            if not start.is_valid or not len(start):
                rows.append((raw, 0, 0))
                continue
            begin, length = start.values.to_numpy(), length.values.to_numpy()
            order = np.argsort(begin)
            begin, reach = begin[order], np.maximum.accumulate((begin + length)[order])
            new_span = np.append(True, begin[1:] > reach[:-1])
            cuts = np.append(np.flatnonzero(new_span)[1:] - 1, len(begin) - 1)
            a, b = begin[new_span], reach[cuts]
            kept = b"".join(raw[i:j] for i, j in zip([0, *b], [*a, len(raw)]))
            rows.append((kept, int((b - a).sum()), len(a)))
        columns = list(zip(*rows)) or [[]] * 3
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.int64())], list(new))

    joined = keyed.join(spans, ["_id", "_twin"], "left")
    # Called nondeterministic, as the optimizer would otherwise cut every text again for a filter.
    return joined.withColumn("_left", remove.asNondeterministic()(text_col, "_starts", "_sizes")) \
        .select(*(c for c in keyed.columns if c not in ("_id", "_twin")), "_left.*")


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
