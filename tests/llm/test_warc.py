"""Archives written and read back, against hashes and groups computed plainly."""

from __future__ import annotations

import gzip
import hashlib

from vantage.llm import warc

GAP = "\r\n\r\n"


def test_round_trip(spark, tmp_path):
    # Pages made up for the test: repeated, small, empty and missing ones, and some with blank lines inside.
    tricky = [GAP, f"a{GAP}", f"{GAP}b", f"x{GAP}{GAP}WARC/1.1\r\nContent-Length: 3{GAP}y" * 60, "é漢🙂" * 400, "\r\n" * 900]
    big = "same page " * 200
    pages = [(i, f"http://e.example/{i}", h) for i, h in enumerate([*tricky, *tricky, big, big, big, "small", "small",
                                                                     "", None, "z" * 3_000_000])]
    pages += [(900, None, big), (901, "http://e.example/a b\r\nX: y", "odd address")]
    df = spark.createDataFrame(pages, "id long, url string, html string")
    path = str(tmp_path / "out")
    warc.write_archive(df, path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    got = {int(c.capture_id[10:-1]): c for c in captures}
    assert len(captures) == len(got) == len(pages)
    for i, url, html in pages:
        raw = (html or "").encode()
        same = [j for j, _, h in pages if h == html]
        c = got[i]
        assert c.response.payload_digest == hashlib.sha1(raw).hexdigest()
        assert c.request.concurrent_to == c.response.record_id == c.metadata.concurrent_to
        assert c.metadata.payload == f"payloadLength: {len(raw)}\r\n".encode()
        if len(raw) >= warc.LEAST_SHARED and i != max(same):
            assert c.response.warc_type == "revisit" and c.response.refers_to == f"<urn:page:{max(same)}>"
        else:
            assert c.response.warc_type == "response" and bytes(c.response.payload) == raw
            assert c.response.refers_to is None and c.response.payload_bytes == len(raw)


def test_reads_archives_of_other_writers(spark, tmp_path):
    """One gzip member per record, and a response that names its request."""
    def member(kind, name, block, extra=""):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{extra}Content-Length: {len(block)}"
        return gzip.compress((head + GAP + block + GAP).encode())

    link = "WARC-Concurrent-To: <q>\r\n"
    (tmp_path / "a.warc.gz").write_bytes(member("warcinfo", "i", "") + member("request", "q", "GET /" + GAP)
                                         + member("response", "r", "body", link) + member("metadata", "m", "k: v", link))
    rows = {r.capture_id: r for r in warc.assemble_captures(warc.read_records(spark, str(tmp_path))).collect()}
    assert set(rows) == {"<i>", "<q>"} and rows["<i>"].response is None
    assert bytes(rows["<q>"].response.payload) == b"body" and rows["<q>"].metadata.record_id == "<m>"


def test_query_and_empty_table(spark, sf0001, tmp_path):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    rows = warc.archived_pages(spark, sf0001).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in rows} == {
        i: (len(h.encode()), hashlib.sha1(h.encode()).hexdigest()) for i, h in pages.items()}
    empty = spark.createDataFrame([], "id long, url string, html string")
    warc.write_archive(empty, str(tmp_path / "none"))
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path / "none"))).count() == 0
