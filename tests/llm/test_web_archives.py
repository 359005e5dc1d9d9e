"""Web archives by exact round trips. All pages are made up for the tests."""

import base64
import gzip
import hashlib
import io
import random

from quillstream.config import work_dir
from quillstream.llm import web_archives

SCHEMA = "page_id long, url string, html string, same string, chunk int, data string"


def test_pages_come_back_as_they_were(spark):
    pick = random.Random(1)
    long = "".join(pick.choices("ab\r\n ü文\U0001F9FF<>", k=9000))
    rows = [(1, "http://a.example/1", "<p>one</p>"), (2, "http://a.example/ü \r\nX: y", long), (3, None, None), (4, "", ""), (5, "u", long),
            (6, "u", "<p>one</p>"), (7, "u", "\r\n\r\n"), (8, "u", "WARC/1.1\r\n\r\n"), (None, "u", long), (None, "u", "lone"),
            (9, "u", "x" * 1000), (10, "u", "x" * 2000), (11, "u", "twice"), (11, "u", "twice"), (12, "u", "twice")]
    pages = spark.createDataFrame([(*r, "s", 0, "d") for r in rows], SCHEMA).repartition(3)
    manifest = web_archives.write_archives(pages, work_dir(spark, "test"), chunk=1000, archive_bytes=500)
    chunks = web_archives.read_archives(manifest, chunk=1000).toPandas()
    assert manifest.count() > 3 and manifest.agg({"records": "sum"}).first()[0] == len(rows)

    texts = {1: "<p>one</p>", 2: long, 3: "", 7: "\r\n\r\n", 8: "WARC/1.1\r\n\r\n", 9: "x" * 1000, 10: "x" * 2000}
    for page, text in texts.items():
        own = chunks[chunks.page_id == page].sort_values("chunk")
        assert b"".join(own.data).decode() == text and set(own.record_type) == {"response"}
        assert own.payload_end.tolist() == [min(len(text.encode()), 1000 * k + 1000) for k in own.chunk]
        assert own["last"].tolist() == [False] * (len(own) - 1) + [True]
        for k, digest in zip(own.chunk, own.payload_digest):  # each chunk has the digest of the payload so far
            assert digest == base64.b32encode(hashlib.sha1(text.encode()[:1000 * k + 1000]).digest()).decode()
    refers = {r.page_id: r.refers_to for r in chunks[chunks.record_type == "revisit"].itertuples() if r.page_id == r.page_id}
    assert refers == {4: 3, 5: 2, 6: 1, 12: 11}
    assert (chunks[chunks.page_id == 11].record_type == "response").sum() == 2
    assert chunks[chunks.page_id.isna() & (chunks.record_type == "revisit")].refers_to.tolist() == [2]
    last = web_archives.read_archives(manifest, payloads=False).toPandas()
    assert len(last) == len(rows) and last.data.isna().all()
    again = last[last.page_id == 5].iloc[0]
    assert (again.payload_end, again.payload_digest) == (
        len(long.encode()), base64.b32encode(hashlib.sha1(long.encode()).digest()).decode())


def test_short_payloads_are_stored_again_on_request(spark):
    pages = spark.createDataFrame([(k, "u", t, "s", 0, "d") for k, t in enumerate(["ab", "ab", "abc", "abc"])], SCHEMA)
    kinds = web_archives.read_archives(web_archives.write_archives(pages, work_dir(spark, "test"), revisits_from=3)).collect()
    assert {r["page_id"]: r["refers_to"] for r in kinds} == {0: None, 1: None, 2: None, 3: 2}
    assert web_archives.read_archives(web_archives.write_archives(pages.limit(0), work_dir(spark, "test"))).count() == 0


def test_other_records_are_passed_over():
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    page = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 19\r\n\r\nHTTP/1.1 200 OK\r\n\r\n" + b"\r\n\r\n"
    with gzip.open(io.BytesIO(gzip.compress(info) + gzip.compress(page))) as file:
        (only,) = web_archives._records(file, 100)
    assert only[:6] == (None, None, "response", None, 0, 0)
