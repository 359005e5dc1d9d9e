"""Token ids in bit-packed files that can be read at any position.

Layout of a file, all numbers little-endian::

    b"QSTOKENS"
    blocks           each BLOCK_IDS ids (the last may hold fewer) of ``width`` bits, bit-packed
    document ids     int64 each
    null marks       uint8 each, 1 where the document id is null
    document ends    uint64 each: ids up to and with the document
    block offsets    uint64 each, one more than there are blocks
    trailer          uint64 each: documents, ids, blocks, width

``width`` is the least number of bits that holds every id of the vocabulary. A block starts on
a byte, so any stretch of ids is read by its blocks alone and unpacked with numpy. Files hold
documents in ascending order of id; their order is that of the manifest's ``first_id``.
"""

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstream.config import saved
from quillstream.llm.filters import with_small_batches
from quillstream.llm.tokens import GROUP, text_encoder

MAGIC = b"QSTOKENS"
BLOCK_IDS = 4096
_MANIFEST = "path string, first_id long, n_docs long, n_ids long"


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each; eight ids fill ``width`` whole bytes."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), width), np.uint8)
    for k in range(8):
        for byte in range(k * width // 8, (k * width + width + 7) // 8):
            shift = 8 * byte - k * width
            moved = rows[:, k] >> np.uint64(shift) if shift >= 0 else rows[:, k] << np.uint64(-shift)
            out[:, byte] |= moved.astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, n: int, width: int) -> np.ndarray:
    """The first ``n`` ids of packed ``data``."""
    rows = np.frombuffer(data, np.uint8).reshape(-1, width)
    out = np.zeros((len(rows), 8), np.uint64)
    for k in range(8):
        for byte in range(k * width // 8, (k * width + width + 7) // 8):
            shift = 8 * byte - k * width
            part = rows[:, byte].astype(np.uint64)
            out[:, k] |= part << np.uint64(shift) if shift >= 0 else part >> np.uint64(-shift)
    return (out & np.uint64((1 << width) - 1)).astype(np.uint32).reshape(-1)[:n]


class TokenFile:
    """Random access to one file: ``ids(start, stop)`` reads only the blocks it needs."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        n_docs, self.n_ids, n_blocks, self.width = np.frombuffer(self.file.read_at(32, size - 32), "<u8").tolist()
        index = self.file.read_at(17 * n_docs + 8 * (n_blocks + 1), size - 32 - 17 * n_docs - 8 * (n_blocks + 1))
        self.doc_ids = np.frombuffer(index, "<i8", n_docs)
        self.null_ids = np.frombuffer(index, np.uint8, n_docs, 8 * n_docs).astype(bool)
        self.ends = np.frombuffer(index, "<u8", n_docs, 9 * n_docs).astype(np.int64)
        self.offsets = np.frombuffer(index, "<u8", n_blocks + 1, 17 * n_docs).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS + 1
        data = self.file.read_at(int(self.offsets[last] - self.offsets[first]), int(self.offsets[first]))
        skip = first * BLOCK_IDS
        return unpack(data, min(self.n_ids, last * BLOCK_IDS) - skip, self.width)[start - skip:stop - skip]

    def documents(self, ids_at_once: int = 1 << 20) -> Iterator[tuple[int, np.ndarray]]:
        """Each document's place and ids, in order, holding about ``ids_at_once`` ids."""
        at = lo = 0
        held = np.zeros(0, np.uint32)
        for k, end in enumerate(self.ends.tolist()):
            if end > lo + len(held):
                lo, held = at, self.ids(at, min(self.n_ids, max(end, at + ids_at_once)))
            yield k, held[at - lo:end - lo]
            at = end

    def close(self):
        self.file.close()


def _write_file(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, width: int):
    """Write a partition's documents as one file, block by block; give its manifest row.

    Each attempt writes a file of its own, and only the manifest rows of attempts that Spark
    has accepted are read, so a repeated task leaves no ids twice.
    """
    encoder = text_encoder(tokenizer)
    out, store = None, None
    doc_ids, lengths, offsets, rest = [], [], [len(MAGIC)], np.zeros(0, np.uint32)
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        for k in range(0, len(ids), GROUP):
            if out is None:
                store, inner = fs.FileSystem.from_uri(folder)
                path = f"{inner}/{uuid.uuid4().hex}.tokens"
                store.create_dir(inner)
                out = store.open_output_stream(path)
                out.write(MAGIC)
            coded = [np.append(x, np.uint32(end_id)) for x in encoder.encode(texts.slice(k, GROUP).to_pylist())]
            doc_ids += ids[k:k + GROUP]
            lengths += map(len, coded)
            rest = np.concatenate([rest, *coded])
            full = len(rest) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, full, BLOCK_IDS):
                offsets.append(offsets[-1] + out.write(pack(rest[at:at + BLOCK_IDS], width)))
            rest = rest[full:]
    if out is None:
        return
    if len(rest):
        offsets.append(offsets[-1] + out.write(pack(rest, width)))
    ends = np.cumsum(np.array(lengths, np.uint64))
    out.write(np.array([x or 0 for x in doc_ids], "<i8").tobytes())
    out.write(np.array([x is None for x in doc_ids], np.uint8).tobytes())
    out.write(ends.astype("<u8").tobytes())
    out.write(np.array(offsets, "<u8").tobytes())
    out.write(np.array([len(doc_ids), int(ends[-1]), len(offsets) - 1, width], "<u8").tobytes())
    out.close()
    yield pa.RecordBatch.from_pydict(
        {"path": [os.path.join(folder, os.path.basename(path))], "first_id": pa.array([doc_ids[0]], pa.int64()),
         "n_docs": [len(doc_ids)], "n_ids": [int(ends[-1])]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every whole text, append ``end_id``, and write the ids in ascending id order.

    ``folder`` is on storage that all executors share. Returns the manifest, one row per file:
    ``path, first_id, n_docs, n_ids, start`` (ids in all files before it). Null texts count as
    empty and hold the end id alone; null ids come first; rows that share an id all stay, in
    any order; a table without rows gives an empty manifest. Other columns are ignored.
    """
    top = max(text_encoder(tokenizer).tokenizer.get_vocab_size() - 1, end_id)
    width = max(1, top.bit_length())

    def write(batches):
        return _write_file(batches, folder, tokenizer, end_id, width)

    ordered = with_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id")
    files = saved(ordered.mapInArrow(write, _MANIFEST), "token-manifest")
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read_files(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            file = TokenFile(path)
            sums = [zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in file.documents()]
            lengths = np.diff(file.ends, prepend=0)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(file.doc_ids, pa.int64(), mask=file.null_ids),
                 "start": pa.array(start + file.ends - lengths), "n_tokens": pa.array(lengths),
                 "ids_crc32": pa.array(sums, pa.int64())})
            file.close()


def token_file_index(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """One row per document, read from the files of ``manifest``: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32``, a checksum of its unpacked ids."""
    files = saved(manifest, "token-manifest")
    return files.repartition(max(1, files.count())).mapInArrow(
        _read_files, "doc_id long, start long, n_tokens long, ids_crc32 long")
