"""WARC archives: writing page captures, reading records, and putting captures together again.

A capture is a transaction of three records: the request, the response (or a
revisit, when the same payload is already archived) and metadata. The records
name the one they belong to in ``WARC-Concurrent-To``. Reading joins them through
these identifiers with a single shuffle and gives one nested row per capture.

Archives are gzip files that Spark's own text source writes and reads, with the
blank lines after a record as line separator; so they can lie in any store that
Spark reaches. Reading streams through a file record by record: a payload that
contains blank lines itself is put together by its content length. Compressed
files are never split, which this relies on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vantage.llm.corpus import read_table
from vantage.session import work_dir

GAP = "\r\n\r\n"
LEAST_SHARED = 1000      # bytes; smaller payloads are stored every time
SALTS = 32               # a payload's copies are looked up in so many groups
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = [("warc_type", "string"), ("record_id", "string"), ("concurrent_to", "string"),
                 ("refers_to", "string"), ("target_uri", "string"), ("date", "string"),
                 ("payload_digest", "string"), ("payload_bytes", "bigint"), ("payload", "binary")]


def record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_of(record_id: Column, kind: str = "bigint") -> Column:
    return F.nullif(F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1), F.lit("")).cast(kind)


def record(kind: str, block: Column, **fields: Column | str) -> Column:
    """The text of one record; fields with a null value are left out."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}")]
    for name, value in fields.items():
        value = F.lit(value) if isinstance(value, str) else value
        lines.append(F.coalesce(F.concat(F.lit(f"\r\n{name.replace('_', '-')}: "), value), F.lit("")))
    size = F.octet_length(block).cast("string")
    return F.concat(*lines, F.lit("\r\nContent-Length: "), size, F.lit(GAP), block)


def with_first_copies(pages: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """``pages`` with payload, its digest and size, and ``first``: the page that holds the same payload.

    ``first`` is the largest id among equal payloads of at least ``least_shared`` bytes, and null
    where a payload is small or not repeated. Equal payloads are counted before they are
    shuffled and looked up in ``SALTS`` groups, so one payload on a third of all pages is no
    bottleneck.
    """
    payload = pages.select("id", "url", F.coalesce("html", F.lit("")).alias("payload")) \
        .withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("long"))
    repeated = payload.where(F.col("size") >= least_shared).groupBy("digest", F.col("size").alias("of_size")) \
        .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1") \
        .select("digest", "of_size", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = payload.withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int"))
    same = (salted.digest == repeated.digest) & (salted.salt == repeated.salt) & (salted["size"] == repeated.of_size)
    return salted.join(repeated.hint("shuffle_hash"), same, "left") \
        .select("id", "url", "payload", salted.digest, "size", "first")


def write_archive(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED) -> None:
    """Write a request, a response or revisit, and a metadata record for every row of (id, url, html).

    A null page is an empty payload, a null address is left out. The page with the largest id among
    equal payloads is the response, the others revisit it. Ids name records, so they should be
    unique; rows that repeat an id are read back as one capture.
    """
    found = with_first_copies(pages, least_shared)
    name, first = record_name(F.col("id")), record_name(F.col("first"))
    common = {"WARC_Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
              "WARC_Target_URI": F.regexp_replace("url", r"[\s\x00-\x1F]", "%20")}
    shared = common | {"WARC_Record_ID": name, "Content_Type": "application/http; msgtype=response",
                       "WARC_Payload_Digest": F.concat(F.lit("sha1:"), "digest")}
    other = common | {"WARC_Concurrent_To": name}
    request = record("request", F.lit("GET / HTTP/1.1" + GAP), WARC_Record_ID=F.replace(name, F.lit(">"), F.lit(":request>")),
                     Content_Type="application/http; msgtype=request", **other)
    revisits = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    response = F.when(revisits, record("revisit", F.lit(HTTP_HEAD), WARC_Refers_To=first,
                                       WARC_Profile=REVISIT_PROFILE, **shared)) \
        .otherwise(record("response", F.concat(F.lit(HTTP_HEAD), "payload"), **shared))
    metadata = record("metadata", F.concat(F.lit("payloadLength: "), F.col("size").cast("string"), F.lit("\r\n")),
                      WARC_Record_ID=F.replace(name, F.lit(">"), F.lit(":metadata>")),
                      Content_Type="application/warc-fields", **other)
    found.select(F.concat_ws(GAP, request, response, metadata).alias("value")) \
        .write.option("lineSep", GAP).option("compression", "gzip").text(path)


def parsed(head: bytes, block: bytes, with_payload: bool) -> dict:
    """One record's fields. HTTP headers are cut off the payload; a revisit keeps the payload's digest."""
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    kind = fields.get("warc-type")
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(GAP.encode())[2]
    out = {"warc_type": kind, "record_id": fields.get("warc-record-id"),
           "concurrent_to": fields.get("warc-concurrent-to"), "refers_to": fields.get("warc-refers-to"),
           "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date")}
    if kind == "revisit":
        return out | {"payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    return out | {"payload_digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload),
                  "payload": payload if with_payload or kind == "metadata" else None}


def records_in(chunks: Iterator[tuple[str, bytes]], with_payload: bool) -> Iterator[dict]:
    """Records from the parts of files between blank lines; a file's last record may be cut short.

    A block that ends in a line break runs into the blank line after it, so its last part can hold the
    next record's head as well.
    """
    gap = GAP.encode()
    file, head, block, size, held = None, None, [], 0, 0
    for name, chunk in chunks:
        if head is not None and name != file:
            yield parsed(head, gap.join(block), with_payload)
            head = None
        file = name
        if head is not None:
            held += len(chunk) + (len(gap) if block else 0)
            block.append(chunk)
            if held < size:
                continue
            whole = gap.join(block)
            yield parsed(head, whole[:size], with_payload)
            chunk = whole[size:]
        head = chunk.lstrip(b"\r\n")
        if head.startswith(b"WARC/"):
            at = head.lower().find(b"\r\ncontent-length:")
            size, held, block = int(head[at + 17:].split(b"\r\n")[0]) if at >= 0 else 0, 0, []
        else:
            head = None
    if head is not None:
        yield parsed(head, gap.join(block), with_payload)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the gzip archives at ``path``, with the columns of ``RECORD_FIELDS``.

    Digest and size are those of the whole payload either way; without ``with_payload`` the payload
    itself stays behind. A revisit has the digest that its headers name and no size.
    """
    schema = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in RECORD_FIELDS])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ((f.as_py(), v.as_py()) for b in batches for f, v in zip(b.column(0), b.column(1)))
        rows, size = [], 0
        for row in records_in(chunks, with_payload):
            rows.append(row)
            size += len(row.get("payload") or b"") + 500
            if size > 1 << 23:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    lines = spark.read.option("lineSep", GAP).text(path)
    return lines.select("_metadata.file_path", F.col("value").cast("binary")) \
        .mapInArrow(parse, ", ".join(f"{n} {t}" for n, t in RECORD_FIELDS))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: (capture_id, request, response, metadata), each a record or null.

    Records belong together when they name the same record in ``concurrent_to``, or are that record.
    A record that an archive repeats counts once. Captures without a response are kept.
    """
    whole = F.struct(*(n for n, _ in RECORD_FIELDS))

    def of(*kinds: str) -> Column:
        return F.first(F.when(F.col("warc_type").isin(*kinds), whole), ignorenulls=True)

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and tell how each page was stored."""
    path = f"{work_dir(spark, 'archive')}/warc"
    write_archive(read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url", "html"), path)
    captures = assemble_captures(read_records(spark, path, with_payload=False))
    size = F.regexp_extract(F.col("metadata.payload").cast("string"), r"payloadLength: (\d+)", 1).cast("long")
    return captures.select(
        page_of(F.col("response.record_id")).alias("page_id"),
        F.coalesce("response.payload_bytes", size).alias("payload_bytes"), "response.payload_digest",
        F.col("response.warc_type").alias("record_type"), page_of(F.col("response.refers_to")).alias("refers_to"),
        "response.target_uri")
