"""Prefix trie of conversations: which openings they share, and what sharing them would save.

Each distinct turn is known by 16 bytes of its digest, so a conversation is a key of fixed-width
turn ids, most significant byte first. The distinct keys are put in order over all tasks, which
tells each key how many turns it shares with the one before, wherever the tasks' borders lie. Every
task then builds adaptive radix trees over its keys and adds up what each node needs. Those sums
are of separate conversations or turns, so nodes that several trees hold are simply added together.
"""

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstream.config import saved

#: Bytes of a turn id.
WIDTH = 16
#: Turns in one tree, which bounds its memory. A task builds as many trees as its keys need.
TREE_TURNS = 100_000
#: Where each node layout is full.
SMALL, INDEXED = 16, 48
_NODES = "node_id binary, parent_id binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class RadixNode:
    """A node reached by the bytes ``edge``: those that tell it from its siblings, and all that
    follow without a branch.

    Up to ``SMALL`` children lie beside their sorted first bytes, up to ``INDEXED`` behind an
    index of 256 bytes, and more in one place for every byte.
    """
    __slots__ = ("edge", "entry", "bytes", "children")

    def __init__(self, edge: bytes, entry: tuple | None = None):
        self.edge, self.entry, self.bytes, self.children = edge, entry, bytearray(), []

    def place(self, byte: int) -> int:
        """Where the child for ``byte`` lies, or -1."""
        if len(self.children) <= SMALL:
            return self.bytes.find(byte)
        if len(self.children) <= INDEXED:
            return self.bytes[byte] - 1
        return byte if self.children[byte] else -1

    def add(self, child: "RadixNode") -> None:
        byte, n = child.edge[0], len(self.children)
        if n < SMALL:
            at = sum(b < byte for b in self.bytes)
            self.bytes.insert(at, byte)
            self.children.insert(at, child)
        elif n < INDEXED:
            if n == SMALL:
                index = bytearray(256)
                for k, b in enumerate(self.bytes):
                    index[b] = k + 1
                self.bytes = index
            self.children.append(child)
            self.bytes[byte] = n + 1
        else:
            if n == INDEXED:
                self.children = [self.children[k - 1] if k else None for k in self.bytes]
            self.children[byte] = child


def _shared(a: bytes, b: bytes, step: int = 1) -> int:
    """Bytes that two keys have in common at their start, in whole steps."""
    low, high = 0, min(len(a), len(b)) // step
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * step:middle * step] == b[low * step:middle * step]:
            low = middle
        else:
            high = middle - 1
    return low * step


def insert(root: RadixNode, key: bytes, entry: tuple) -> None:
    """Add a key that the tree does not hold yet."""
    node, at = root, 0
    while at < len(key):
        place = node.place(key[at])
        if place < 0:
            node.add(RadixNode(key[at:], entry))
            return
        child = node.children[place]
        same = _shared(child.edge, key[at:at + len(child.edge)])
        if same < len(child.edge):  # the edge branches or ends inside
            upper = RadixNode(child.edge[:same])
            child.edge = child.edge[same:]
            upper.add(child)
            node.children[place] = child = upper
        node, at = child, at + same
    node.entry = entry


def tree_nodes(root: RadixNode) -> Iterator[tuple]:
    """A row for each prefix of whole turns, with what this tree's keys add to it.

    An entry is ``(conv_id, n, shared, leaf, words)``: the smallest conversation of a key and
    their number, the turns shared with the key before, whether no key continues it, and each
    turn's words. A key brings the nodes below ``shared``; the others came with keys before it.
    """
    # From the top down: where each node begins, and the ids of the prefixes that end on its edge.
    walk = [(root, 0, -1, hashlib.sha256(), None)]
    marks = []
    for k, (node, at, _, digest, above) in enumerate(walk):
        ids, done, end = [], 0, at + len(node.edge)
        for p in range(0 if node is root else at // WIDTH * WIDTH + WIDTH, end + 1, WIDTH):
            digest.update(node.edge[done:p - at])
            done = p - at
            ids.append((p // WIDTH, digest.digest(), above))
            above = ids[-1][1]
        digest.update(node.edge[done:])
        marks.append(ids)
        walk += [(child, end, k, digest.copy(), above) for child in node.children if child]
    # From the bottom up, children before their parents: conv_id, n, shared, leaves, tokens, new children, words.
    sums: list[list | None] = [None] * len(walk)
    for k in range(len(walk) - 1, -1, -1):
        node, _, parent, _, _ = walk[k]
        own = sums[k]
        if node.entry:
            conv, n, shared, leaf, words = node.entry
            own = _joined(own, [conv, n, shared, int(leaf), 0, 0, words])
        if own is None:
            continue
        for depth, node_id, above in reversed(marks[k]):
            new = own[2] < depth
            if depth:
                own[4] += (own[1] - new) * own[6][depth - 1]
            yield node_id, above, depth, own[0], own[1], own[5], own[3], own[4]
            own[5] = int(new)
        if parent >= 0:
            sums[parent] = _joined(sums[parent], own)
        sums[k] = None


_ARROW = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(),
          "array<int>": pa.list_(pa.int32())}


def _batch(rows: list[tuple], kind: str) -> pa.RecordBatch:
    """``rows`` as a record batch of the columns that ``kind`` declares."""
    names, kinds = zip(*[x.split() for x in kind.split(", ")])
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(columns, kinds)], names)


def _joined(a: list | None, b: list) -> list:
    if a is None:
        return b
    return [min(a[0], b[0]), a[1] + b[1], min(a[2], b[2]), a[3] + b[3], a[4] + b[4], a[5] + b[5], max(a[6], b[6], key=len)]


def turn_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` with ``path``, its turns' ids in order, and ``words``, how many each turn has."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn_id = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)), 1, WIDTH)
    turn = F.struct("turn", turn_id.alias("id"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    items = F.array_sort(F.collect_list("item"))
    return rows.filter("conv_id is not null").groupBy("conv_id").agg(items.alias("items")).select(
        "conv_id", F.unhex(F.array_join(F.transform("items", lambda x: F.hex(x["id"])), "")).alias("path"), "items.words")


def _beside_neighbours(keys: DataFrame) -> DataFrame:
    """Sorted ``keys`` with ``shared``, the turns that each has in common with the one before (-1 for
    the very first), and ``leaf``, whether the next one does not continue it."""
    ordered = keys.repartitionByRange("path").sortWithinPartitions("path")
    kind = "path binary, words array<int>, conv_id long, n long, part int, shared int, leaf boolean"

    def run(batches: Iterator[pa.RecordBatch]):
        part, held, shared = TaskContext.get().partitionId(), None, None
        for batch in batches:
            out = []
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                same = None
                if held:
                    same = _shared(held[0], row[0], WIDTH)
                    out.append((*held, part, shared, same < len(held[0])))
                    same //= WIDTH
                held, shared = row, same
            yield _batch(out, kind)
        if held:
            yield _batch([(*held, part, shared, None)], kind)

    rows = saved(ordered.select("path", "words", "conv_id", "n").mapInArrow(run, kind), "sorted-conversations")
    # The keys on either side of a border between tasks: two for each task, so this order is short.
    ends = rows.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("end"))
    beside = ends.select("part", "first", "end", F.lag("end").over(Window.orderBy("part")).alias("before"),
                         F.lead("first").over(Window.orderBy("part")).alias("after"))

    def compare(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield _batch([(part, -1 if before is None else _shared(before, first, WIDTH) // WIDTH,
                           after is None or _shared(end, after, WIDTH) < len(end))
                          for part, first, end, before, after in zip(*[c.to_pylist() for c in batch.columns])], kinds)

    kinds = "part int, first_shared int, last_leaf boolean"
    borders = saved(beside.mapInArrow(compare, kinds), "conversation-borders")
    return rows.join(F.broadcast(borders), "part").select(  # one short row for each task
        "path", "words", "conv_id", "n", F.coalesce("shared", "first_shared").alias("shared"),
        F.coalesce("leaf", "last_leaf").alias("leaf"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      tree_turns: int = TREE_TURNS) -> tuple[DataFrame, DataFrame]:
    """The trie over ``turns`` (``conv_id, turn, role, text``), ordered by ``turn``, null first.

    The first result has a row for each distinct sequence of first turns, the root included:
    ``node_id, parent_id, depth``; ``conv_id`` and ``parent_conv_id``, the smallest conversations that
    begin with it and with its parent; ``n_convs``, ``n_children``; ``n_leaves``, nodes without
    children at or below it; ``saved_tokens``, the words below and in its last turn that storing
    each node once would spare. The second has ``conv_id`` and ``node_id``, where each ends.

    ``conversations`` names further conversations, which may be without turns. Null roles and texts
    count as empty. Rows that share conversation and turn follow each other in an order set by their
    contents, repeated rows included. Rows without a conversation id are left out, since nothing
    tells which belong together. Without rows both results are empty. Other columns are ignored. One
    conversation must fit a task with about 20 bytes a turn; copies of one, or of an opening, are
    added up before they meet.
    """
    keys = saved(turn_keys(turns, conversations), "conversation-keys")
    distinct = saved(keys.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("words").alias("words")), "distinct-conversations")

    def build(batches: Iterator[pa.RecordBatch]):
        root, held = RadixNode(b""), 0
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("path", "conv_id", "n", "shared", "leaf", "words")]
            for path, *entry in zip(*columns):
                insert(root, path, tuple(entry))
                held += len(path) // WIDTH + 1
                if held >= tree_turns:
                    yield from _batches(root)
                    root, held = RadixNode(b""), 0
        if held:
            yield from _batches(root)

    added = {"conv_id": F.min("conv_id")} | {c: F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    nodes = saved(_beside_neighbours(distinct).mapInArrow(build, _NODES).groupBy("node_id", "parent_id", "depth")
                  .agg(*[value.alias(name) for name, value in added.items()]), "trie-nodes")
    parents = nodes.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent_id", "left"), keys.select("conv_id", F.unhex(F.sha2("path", 256)).alias("node_id"))


def _batches(root: RadixNode, at_once: int = 20_000) -> Iterator[pa.RecordBatch]:
    rows = tree_nodes(root)
    while some := list(islice(rows, at_once)):
        yield _batch(some, _NODES)


def member_digests(ends: DataFrame, at_once: int = 10_000) -> DataFrame:
    """For each node where conversations end, ``ends_sha256``: the digest of their ids in ascending
    order, joined by commas. Two corpora can thus be compared without their lists of members.

    Ids are joined in pieces of ``at_once`` over all tasks, and a digest then takes the pieces in
    turn, so a node's members are never held together.
    """
    pieces_kind, kind = "node_id binary, first long, ids string", "node_id binary, ends_sha256 string"

    def join(batches: Iterator[pa.RecordBatch]):
        node, ids = None, []
        for batch in batches:
            out = []
            for this, conv in zip(*[column.to_pylist() for column in batch.columns]):
                if ids and (this != node or len(ids) == at_once):
                    out.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = this
                ids.append(conv)
            yield _batch(out, pieces_kind)
        if ids:
            yield _batch([(node, ids[0], ",".join(map(str, ids)))], pieces_kind)

    def digest(batches: Iterator[pa.RecordBatch]):
        node, so_far = None, None
        for batch in batches:
            out = []
            for this, _, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if this == node:
                    so_far.update(b"," + ids.encode())
                    continue
                if node is not None:
                    out.append((node, so_far.hexdigest()))
                node, so_far = this, hashlib.sha256(ids.encode())
            yield _batch(out, kind)
        if node is not None:
            yield _batch([(node, so_far.hexdigest())], kind)

    pieces = ends.select("node_id", "conv_id").repartitionByRange("node_id", "conv_id").sortWithinPartitions("node_id", "conv_id") \
        .mapInArrow(join, pieces_kind)
    return pieces.repartition("node_id").sortWithinPartitions("node_id", "first").mapInArrow(digest, kind)
