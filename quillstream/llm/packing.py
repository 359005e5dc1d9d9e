"""Fixed-length training sequences from whole documents, by hierarchical best-fit packing.

Documents are tokenized and cut where they exceed a sequence. Every partition packs its own
pieces best-fit; sequences that are almost full are done, and the rest are single items from
then on. Groups of partitions then merge, packing those items again, until one group is left.
Items of one length are alike, so merging needs only their counts; each piece then finds its
place by the number of its item among those of the same length.
"""

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstream.config import saved
from quillstream.llm.filters import with_small_batches
from quillstream.llm.tokens import GROUP, text_encoder

_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, offset long, held long, nth long"
_PLACED_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), *((name, pa.int64()) for name in (
    "start", "length", "ids_crc32", "bin", "offset", "held", "nth"))])
_MOVES = ["from_node", "from_held", "begin", "end", "shift", "each", "node_to", "first_bin", "at", "fill", "first_nth", "opened"]


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms: list[int] = []  # the distinct amounts of free room, ascending
    held: dict[int, list[int]] = {}
    n = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        at = bisect_left(rooms, need)
        if at < len(rooms):
            room = rooms[at]
            own = held[room].pop()
            if not held[room]:
                del held[room], rooms[at]
        else:
            own, room, n = n, size, n + 1
        bins[k], offsets[k] = own, size - room
        left = room - need
        if left:
            if left not in held:
                insort(rooms, left)
                held[left] = []
            held[left].append(own)
    return bins, offsets


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, size: int):
    """Frames of pieces: documents of more than ``size`` ids are cut, the first piece shorter."""
    encoder = text_encoder(tokenizer)
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        rows = []
        for k in range(0, len(ids), GROUP):
            for doc, coded in zip(ids[k:k + GROUP], encoder.encode(texts.slice(k, GROUP).to_pylist())):
                coded = np.append(coded, np.uint32(end_id)).astype("<u4")
                at = 0
                for piece, end in enumerate(range((len(coded) - 1) % size + 1, len(coded) + 1, size)):
                    rows.append((doc, piece, at, end - at, zlib.crc32(coded[at:end].tobytes())))
                    at = end
        if rows:
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]) \
                .astype({"doc_id": "Int64"})


def _pack_pieces(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Add each piece's bin and offset, the ids the bin has, and its number among bins with as many."""
    lengths = rows["length"].to_numpy()
    bins, offsets = best_fit(lengths, size)
    held = np.bincount(bins, lengths).astype(np.int64)
    nth = pd.Series(held).groupby(held).cumcount().to_numpy()
    return rows.assign(bin=bins, offset=offsets, held=held[bins], nth=nth[bins])


def _fit_counts(counts: dict[int, int], size: int) -> tuple[list[tuple[int, ...]], list[tuple[int, int, int]]]:
    """``best_fit`` for a number of items of each length, many bins at a time.

    Returns moves (length, number of the first item, items for each bin, first bin, bins, offset)
    and the bins in order, as (first bin, bins, ids in each).
    """
    rooms: list[int] = []
    free: dict[int, list[tuple[int, int]]] = {}
    moves, n = [], 0

    def keep(room: int, first: int, bins: int):
        if room not in free:
            insort(rooms, room)
            free[room] = []
        free[room].append((first, bins))

    for need in sorted(counts, reverse=True):
        item, left = 0, counts[need]
        while left:
            at = bisect_left(rooms, need)
            if at < len(rooms):
                room = rooms[at]
                first, bins = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first, bins = size, n, -(-left // (size // need))
                n += bins
            each = min(room // need, left)
            used = min(bins, left // each)
            if used < bins:
                keep(room, first + used, bins - used)
            keep(room - each * need, first, used)
            moves.append((need, item, each, first, used, size - room))
            item, left = item + each * used, left - each * used
    return moves, sorted((first, bins, size - room) for room, held in free.items() for first, bins in held)


def merge_counts(rows: pd.DataFrame, size: int, merge: int) -> pd.DataFrame:
    """Pack the items of some nodes, given as ``node, held, n``, into the bins of one node.

    In the result, the items ``begin`` to ``end`` of a node and length go to bins from
    ``first_bin`` on, ``each`` to a bin; ``opened`` adds up to the number of bins.
    """
    owners: dict[int, list[tuple[int, int, int]]] = {}  # by length: first item, end, node
    counts: dict[int, int] = {}
    for node, held, n in rows.sort_values("node")[["node", "held", "n"]].itertuples(index=False, name=None):
        before = counts.get(held, 0)
        owners.setdefault(held, []).append((before, before + n, node))
        counts[held] = before + n
    moves, groups = _fit_counts(counts, size)
    firsts, numbers, seen = [first for first, _, _ in groups], [], {}
    for _, bins, fill in groups:
        numbers.append(seen.get(fill, 0))
        seen[fill] = numbers[-1] + bins
    out = []
    for need, item, each, first, used, offset in moves:
        for k in range(bisect_left(firsts, first), bisect_left(firsts, first + used)):
            own, bins, fill = groups[k]
            start = item + (own - first) * each
            end = start + bins * each
            for low, high, node in owners[need]:
                if low < end and start < high:
                    opened = bins if offset == 0 and low <= start else 0
                    out.append((node, need, max(start, low) - low, min(end, high) - low, low - start, each, node // merge, own,
                                offset, fill, numbers[k], opened))
    return pd.DataFrame(out, columns=_MOVES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, slack: float = 0.005,
                   merge: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``size`` ids.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; the pieces of a
    sequence follow each other without gaps. A sequence with at most ``slack`` of free room is
    closed where it is filled; others are merged ``merge`` partitions at a time.

    Null and empty texts hold the end id alone; rows with a null or repeated id are packed like
    any other; a table without rows gives none. Other columns are ignored.
    """
    done = int(np.ceil(size * (1 - slack)))
    picked = with_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def first(batches):
        parts = list(_pieces(batches, tokenizer, end_id, size))
        if parts:
            rows = _pack_pieces(pd.concat(parts, ignore_index=True), size)
            yield pa.RecordBatch.from_pandas(rows, schema=_PLACED_ARROW, preserve_index=False)

    placed = saved(picked.mapInArrow(first, _PLACED).withColumn("node", F.spark_partition_id().cast("long")), "packing")
    counts = placed.groupBy("node", "held").agg((F.max("nth") + 1).alias("n"))
    nodes, n = (placed.agg(F.max("node")).first()[0] or 0) + 1, 0
    placed = placed.withColumn("level", F.lit(0))
    while nodes > 1:
        moves = saved(counts.filter(F.col("held") < done).groupBy(F.floor(F.col("node") / merge)).applyInPandas(
            lambda rows: merge_counts(rows, size, merge), ", ".join(f"{name} long" for name in _MOVES)), "packing-moves")
        counts = moves.groupBy(F.col("node_to").alias("node"), F.col("fill").alias("held")).agg(F.sum("opened").alias("n"))
        nodes, n = -(-nodes // merge), n + 1
        step, within = F.expr("(nth + shift) div each"), F.expr("(nth + shift) % each")
        new = {"level": F.lit(n), "node": F.col("node_to"), "bin": F.col("first_bin") + step, "held": F.col("fill"),
               "nth": F.col("first_nth") + step, "offset": F.col("offset") + F.col("at") + within * F.col("held")}
        here = F.expr("node = from_node and held = from_held and nth >= begin and nth < end")
        placed = placed.join(moves, here, "left").select("doc_id", "piece", "start", "length", "ids_crc32", *[
            F.when(F.col("from_node").isNull(), F.col(name)).otherwise(value).alias(name) for name, value in new.items()])
    # A sequence is known by level, node and bin; each has its own range of bits.
    number = F.shiftleft(F.col("level").cast("long"), 58).bitwiseOR(F.shiftleft("node", 32)).bitwiseOR(F.col("bin"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", number.alias("sequence_id"), "offset")
