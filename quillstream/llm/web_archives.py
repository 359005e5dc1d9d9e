"""Web pages as WARC archives, written and read as a table of chunks.

A payload is handled as rows of record and chunk number, each with a bounded piece of it, so that
no task ever holds a whole record of any size in Python. When archives are read, every chunk
carries the digest of its payload up to there, and the last one that of the whole. A payload that
another page has already brought is not stored again: its record only refers to the first.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstream.config import saved

#: Bytes of a payload in one row.
CHUNK = 1 << 20
#: Bytes after which a new archive begins.
ARCHIVE_BYTES = 1 << 30
_MANIFEST = "path string, records long, bytes long"
_CHUNKS = "page_id long, url string, record_type string, refers_to long, chunk long, payload_end long, " \
          "payload_digest string, last boolean, data binary"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def _head(page: dict, date: str) -> bytes:
    """Everything of a record that comes before its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n").encode()
    revisit = page["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    url = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
    name = f"urn:page:{page['page_id']}" if page["page_id"] is not None else f"urn:uuid:{uuid.uuid4()}"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + (0 if revisit else page['size'])}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", f"WARC-Profile: {_SAME}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + http


class _Writer:
    """Archives of one task, each record a gzip member of its own, as readers of WARC expect."""

    def __init__(self, folder: str, date: str, most_bytes: int):
        self.folder, self.date, self.most_bytes, self.out, self.done = folder, date, most_bytes, None, []
        self.store, self.inner = fs.FileSystem.from_uri(folder)

    def begin(self, page: dict) -> None:
        if self.out and self.out.tell() >= self.most_bytes:
            self.close()
        if not self.out:
            # Each attempt has files of its own; the manifest names those of attempts that Spark accepts.
            self.name, self.records = f"{uuid.uuid4().hex}.warc.gz", 0
            self.store.create_dir(self.inner)
            self.out = self.store.open_output_stream(f"{self.inner}/{self.name}", compression=None)
        self.member, self.records = zlib.compressobj(3, wbits=31), self.records + 1
        self.write(_head(page, self.date))

    def write(self, data) -> None:
        self.out.write(self.member.compress(data))

    def end(self) -> None:
        self.out.write(self.member.compress(b"\r\n\r\n") + self.member.flush())

    def close(self) -> None:
        if self.out:
            self.done.append((f"{self.folder}/{self.name}", self.records, self.out.tell()))
            self.out.close()
            self.out = None


def write_archives(pages: DataFrame, folder: str, revisits_from: int = 0, chunk: int = CHUNK,
                   archive_bytes: int = ARCHIVE_BYTES, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write a record for every row of ``pages`` to archives in ``folder``, which all executors share.
    Payloads pass in pieces of ``chunk`` bytes, and a new archive begins after ``archive_bytes``.

    Of rows with equal payloads of at least ``revisits_from`` bytes, that with the smallest id is a
    response, and the others are revisits that refer to it without the payload. Returns the
    manifest: ``path, records, bytes`` of each archive.

    Null payloads count as empty, null urls as ``about:blank``; white space and control characters
    of a url are escaped. A row without id refers to the others like a row with a large one; if no
    row of a payload has an id, all are responses, as are all rows that share payload and smallest
    id. A table without rows gives an empty manifest. Other columns are ignored.
    """
    html = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        html.alias("html"), F.sha2(html, 256).alias("same"))
    # Only payloads that several rows have: a short table, which Spark sends to all tasks if it is small.
    several = rows.filter(F.octet_length("html") >= revisits_from).groupBy("same").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1 and first_id is not null")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(), F.col("first_id"))
    data = F.col("html").cast("binary")
    told = rows.join(saved(several.drop("n"), "shared-payloads"), "same", "left").select(
        "page_id", "url", refers.alias("refers_to"), F.octet_length("html").cast("long").alias("size"),
        F.sha1(data).alias("sha1"), data.alias("data"))
    last = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(F.col("size") / chunk) - 1, F.lit(0))).otherwise(0)
    chunks = told.select("*", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("chunk")).select(
        "page_id", "url", "refers_to", "size", "sha1", "chunk",
        F.when(F.col("refers_to").isNull(), F.substring("data", F.col("chunk") * chunk + 1, F.lit(chunk))).alias("data"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]):
        out, begun = _Writer(folder, date, archive_bytes), False
        for batch in batches:
            pieces = batch.column(6)
            for k, page in enumerate(batch.drop_columns(["data"]).to_pylist()):
                if page["chunk"] == 0:
                    if begun:
                        out.end()
                    out.begin(page)
                    begun = True
                if pieces[k].is_valid:
                    out.write(pieces[k].as_buffer())
        if begun:
            out.end()
            out.close()
            yield pa.RecordBatch.from_pylist([dict(zip(("path", "records", "bytes"), x)) for x in out.done])

    return saved(chunks.mapInArrow(write, _MANIFEST), "archive-manifest")


def _number(value: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
    return int(found[1]) if found else None


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    out = {}
    for line in iter(lambda: next(lines, b"").rstrip(b"\r\n"), b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _records(file, chunk: int) -> Iterator[tuple]:
    """The chunks of an open archive's responses and revisits, in order."""
    while line := file.readline():
        if not line.strip():
            continue
        head = _fields(file)
        left = int(head["content-length"])
        kind = head.get("warc-type")
        if kind not in ("response", "revisit"):
            while left:
                left -= len(file.read(min(left, chunk)))
            continue
        seen = []
        for line in file:
            seen.append(line)
            left -= len(line)
            if not line.strip() or left <= 0:
                break
        http = _fields(iter(seen[1:]))
        about = (_number(head.get("warc-record-id")), head.get("warc-target-uri"), kind, _number(head.get("warc-refers-to")))
        if kind == "revisit":
            digest = head.get("warc-payload-digest", "").rpartition(":")[2]
            yield *about, 0, int(http.get("content-length", 0)), digest, True, None
            continue
        digest, k, end = hashlib.sha1(), 0, 0
        while k == 0 or left:
            data = file.read(min(left, chunk))
            if left and not data:
                raise EOFError(f"the archive ends inside the record {head.get('warc-record-id')}")
            digest.update(data)
            left, end = left - len(data), end + len(data)
            yield *about, k, end, base64.b32encode(digest.digest()).decode(), not left, data
            k += 1


def read_archives(manifest: DataFrame, payloads: bool = True, chunk: int = CHUNK) -> DataFrame:
    """The responses and revisits of the archives that ``manifest`` names, as a table of chunks.

    Returns ``page_id, url, record_type, refers_to, chunk`` (from 0), ``payload_end`` (bytes of the
    payload up to and with this chunk), ``payload_digest`` (base32 SHA-1 of those bytes), ``last``
    and ``data``. A revisit is one row without data that gives size and digest of the payload it
    refers to. Without ``payloads`` only the last row of each record is returned, without data.
    Records of other programs are read too; an id that is not of this module's form is null.
    """
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]
    names = [x.split()[0] for x in _CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_stream(inner, compression=None) as raw, gzip.open(raw) as file:
                    rows = _records(file, chunk) if payloads else (
                        (*row[:-1], None) for row in _records(file, chunk) if row[7])
                    held = 0

                    def part(row) -> int:
                        nonlocal held
                        held += 500 + len(row[-1] or b"")
                        return held // (8 * CHUNK)

                    for _, some in groupby(rows, part):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(column, kind) for column, kind in zip(zip(*some), kinds)], names)

    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(read, _CHUNKS)
