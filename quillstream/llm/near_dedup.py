"""Near-duplicate groups from bottom-k sketches.

A document's shingles are hashed with one function, and the smallest values are its sketch.
Inverted lists of the sketches' rarest values lead to documents that may be alike, the bottom-k
of the two sketches' union estimates how alike, and the full shingle sets decide.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstream.config import saved
from quillstream.llm.filters import with_small_batches, worker_cache
from quillstream.operators.components import connected_components

SKETCH = 32
#: Alike documents share at least this part of their sketches: at a similarity of 0.8 or more,
#: about one pair in 25,000 does not, and at 0.85 about one in two million.
SHARED = 0.5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, kept for the next texts; emptied when it holds 200,000."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Ascending distinct hashes of the text's runs of ``words`` words.

    Words are separated by ASCII white space and A-Z are lower-cased. A text with fewer words
    has one shingle, the whole sequence; one without words has none.
    """
    split = (text or "").encode("utf-8", "replace").lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    hashes = worker_cache("word hashes", _WordHashes)
    hashed = np.fromiter(map(hashes.__getitem__, split), np.uint64, len(split))
    size = min(words, len(hashed))
    out = np.full(len(hashed) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ hashed[k:len(hashed) - size + 1 + k]) * _MULTIPLIER
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _digest(values: np.ndarray) -> str:
    return hashlib.blake2b(values.tobytes(), digest_size=16).hexdigest()


_SKETCHES = "doc_id long, text_key long, n_shingles long, set_key string, sketch array<long>"


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in small parts, as shingle sets take more memory than their texts."""
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def _sketch(batches: Iterator[pa.RecordBatch], words: int):
    for batch in _slices(batches):
        rows = []
        for text in batch.column(2):
            values = shingles(text.as_py(), words)
            rows.append((len(values), _digest(values), values[:SKETCH].view(np.int64)))
        n, keys, sketches = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(keys, pa.string()),
             pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "set_key", "sketch"])


def _posting_lists(sets: DataFrame, values: str, shared: float) -> DataFrame:
    """``value, key, n, central, after``: each set under those of its values that lead to all partners
    with which it has at least the part ``shared`` of its values in common.

    Two sets with c values in common also have one in common among the first ``size - c + 1`` of
    each, in any order. With the rarest first, passages that many documents hold come last.
    ``central`` is high for a set whose values many others hold; ``after`` counts the set's
    values from this one on.
    """
    held = saved(sets.select("key", "n", F.size(values).alias("size"), F.explode(values).alias("value")), "values")
    common = saved(held.groupBy("value").agg(F.count("*").alias("holders")).filter("holders > 1"), "holders")
    found = held.join(common, "value").groupBy("key").agg(
        F.first("n").alias("n"), F.first("size").alias("size"),
        F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("held"))
    # Values that only this set holds are rarer than all others and lead nowhere.
    length = F.greatest(F.lit(0), F.size("held") - F.ceil(F.col("size") * shared).cast("int") + 1)
    central = F.aggregate("held", F.lit(0.0), lambda total, x: total + F.log(x["holders"])) / F.col("size")
    return saved(found.select("key", "n", central.alias("central"), F.size("held").alias("common"),
                              F.posexplode(F.slice("held", F.lit(1), length)).alias("pos", "at"))
                 .select("at.value", "key", "n", "central", (F.col("common") - F.col("pos")).alias("after")),
                 "posting-lists")


def _likely(pairs: DataFrame, sets: DataFrame, least_estimate: float) -> DataFrame:
    """The pairs ``a, b`` whose similarity, estimated from the union of their sketches, suffices."""
    one = sets.select(F.col("key").alias("a"), F.col("sketch").alias("sa"))
    two = sets.select(F.col("key").alias("b"), F.col("sketch").alias("sb"))
    # Hashes are unsigned; with the top bit flipped they sort as such.
    top = F.lit(-(1 << 63))
    union = F.sort_array(F.transform(F.array_union("sa", "sb"), lambda x: x.bitwiseXOR(top)))
    least = F.transform(F.slice(union, 1, SKETCH), lambda x: x.bitwiseXOR(top))
    estimate = F.size(F.array_intersect(F.array_intersect("sa", "sb"), least)) / F.size(least)
    return saved(pairs.join(one, "a").join(two, "b").filter(estimate >= least_estimate).select("a", "b"), "likely-pairs")


def _full_sets(keys: DataFrame, sets: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``key, n, shingles`` of the sets in ``keys``, from the whole texts."""
    wanted = saved(keys.join(sets, "key").select("doc_id", "text_key", "key"), "wanted-sets")
    # The wanted sets grow with the corpus, so they are never broadcast.
    # Grouping by the join's columns as well leaves the texts where the join has put them.
    texts = docs.join(wanted.hint("merge"), ["doc_id", "text_key"]).groupBy("doc_id", "text_key", "key") \
        .agg(F.first("text").alias("text")).select("key", "text")

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in _slices(batches):
            found = [shingles(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in found], pa.int64()),
                 pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))], ["key", "n", "shingles"])

    return saved(texts.mapInArrow(run, "key long, n long, shingles array<long>"), "full-sets")


def _alike(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity."""
    one = full.select(F.col("key").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("x"))
    two = full.select(F.col("key").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return saved(pairs.join(one, "a").join(two, "b").filter(100 * shared >= percent * (F.col("na") + F.col("nb") - shared))
                 .select("a", "b"), "near-pairs")


def _in_groups(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The posting lists that span several groups, with each set's ``component`` and the
    ``largest`` one of the list."""
    grouped = saved(lists.join(connected_components(links).withColumnRenamed("node", "key"), "key", "left")
                    .withColumn("component", F.coalesce("component", "key")), "grouped-lists")
    spans = grouped.groupBy("value", "component").count().groupBy("value").agg(
        F.count("*").alias("groups"), F.max_by("component", F.struct("count", "component")).alias("largest"))
    return saved(grouped.join(spans.filter("groups > 1").drop("groups"), "value"), "open-lists")


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Returns one row per row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, its own included), ``kept`` (the id is that smallest one) and ``text_key`` (a
    hash that tells rows of one id apart).

    Equal shingle sets are one node, so copies are never paired. First every node is compared
    with the most central one of each of its lists. Where a list then still spans several groups,
    its nodes get exact lists of their full sets, are compared with the most central ones there,
    and then with every node of another group that can still reach the similarity.

    Null texts count as empty; documents without words link with nothing. Rows without an id
    join the group of documents with the same shingles but link no others, and all of them are
    kept if the group has no id. A table without rows gives none. Other columns are ignored.
    """
    docs = with_small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))
    rows = saved(docs.mapInArrow(lambda x: _sketch(x, words), _SKETCHES), "sketches")
    sets = saved(rows.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("least"), F.first("n_shingles").alias("n"),
        F.first("sketch").alias("sketch"))
        .select(F.monotonically_increasing_id().alias("key"), "set_key", "least.*", "n", "sketch"), "shingle-sets")

    def comparable(x: str, y: str):
        return 100 * F.least(x, y) >= percent * F.greatest(x, y)

    def ordered(x: str, y: str):
        return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")

    def with_hubs(lists: DataFrame) -> DataFrame:
        """Each set paired with the most central one of each of its lists: of edited copies, the
        least edited is alike to the most others."""
        hubs = saved(lists.groupBy("value").agg(F.max(F.struct("central", "key", "n")).alias("hub"))
                     .select("value", F.col("hub.key").alias("hub"), F.col("hub.n").alias("m")), "hubs")
        near = lists.join(hubs, "value").filter((F.col("key") != F.col("hub")) & comparable("n", "m"))
        return near.select(*ordered("key", "hub")).distinct()

    lists = _posting_lists(sets, "sketch", SHARED)
    likely = _likely(with_hubs(lists), sets, percent / 100 - 0.3)
    # The texts move once, for every set that shares a list with another.
    full = _full_sets(lists.select("key").distinct(), sets, docs, words)
    links = _alike(likely, full, percent)

    undecided = _in_groups(lists, links).select("key").distinct()
    exact = _posting_lists(full.join(undecided, "key"), "shingles", percent / 100)
    links = links.unionByName(_alike(with_hubs(_in_groups(exact, links)), full, percent))
    rest = _in_groups(exact, links)
    left = rest.filter("component <> largest").select("value", "key", "n", "after", "component")
    right = rest.select("value", F.col("key").alias("other"), F.col("n").alias("m"), F.col("after").alias("left"),
                        F.col("component").alias("group"), (F.col("component") == F.col("largest")).alias("main"))
    # All that two sets share comes at or after the first value they share.
    enough = (100 + percent) * F.least("after", "left") >= percent * (F.col("n") + F.col("m"))
    across = left.join(right, "value").filter((F.col("component") != F.col("group")) & comparable("n", "m") & enough
                                              & (F.col("main") | (F.col("key") < F.col("other"))))
    links = links.unionByName(_alike(saved(across.select(*ordered("key", "other")).distinct(), "pairs"), full, percent))

    members = sets.select("key", "set_key", "doc_id") \
        .join(connected_components(links).withColumnRenamed("node", "key"), "key", "left") \
        .withColumn("component", F.coalesce("component", "key"))
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = saved(members.join(least, "component").select("set_key", "component_id"), "groups")
    # Both sides are plain scans, so Spark can split the partition of a set with very many copies.
    linked = rows.filter("n_shingles > 0").join(named, "set_key", "left")
    alone = rows.filter("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return linked.unionByName(alone.select(linked.columns)).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        "text_key")


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, words: int = 5,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns."""
    dropped = saved(near_duplicates(docs, percent, words, id_col, text_col).filter("not kept")
                    .select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key")).distinct(), "dropped")
    # A row travels as one column, whatever its columns are called.
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("key"))
    same = F.col("id").eqNullSafe(F.col("dropped_id")) & (F.col("key") == F.col("dropped_key"))
    return keyed.join(dropped, same, "left_anti").select("row.*")
