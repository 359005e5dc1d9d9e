"""Document fingerprints from closed syncmers, in DataFrame functions only.

Words are hashed, and a run of ``RUN`` words is an anchor if the smallest of its hashes is its
first or its last. Whether a run is one depends on the run alone, so an edit changes only the
anchors that it touches. The smallest anchor hashes are the document's fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 4
#: Anchors in a fingerprint; texts with fewer have them all.
KEPT = 64


def with_anchors(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``: the text's anchors as structs ``at`` (number of its first word) and ``hash``.

    Words are separated by white space. A text of fewer than ``RUN`` words has one anchor, the
    whole; a null, empty or blank one has none. ``out`` must be a new name.
    """
    hashes = out + "_words"
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+"), lambda w: w != "")
    df = df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))

    def anchor(at: Column) -> Column:
        run = [F.get(F.col(hashes), at + k) for k in range(RUN)]
        closed = F.least(run[0], run[-1]) <= F.least(*run[1:-1])
        return F.when(closed, F.struct(at.alias("at"), F.xxhash64(*run).alias("hash")))

    size = F.size(hashes)
    every = F.filter(F.transform(F.sequence(F.lit(0), size - RUN), anchor), lambda x: x.isNotNull())
    whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(hashes).alias("hash")))
    return df.withColumn(out, F.when(size >= RUN, every).when(size > 0, whole).otherwise(F.slice(whole, 1, 0))) \
        .drop(hashes)


def with_fingerprint(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``: the ``KEPT`` smallest distinct anchor hashes, ascending. Equal texts have
    equal fingerprints; a text without words has an empty one. ``out`` must be a new name."""
    anchors = out + "_anchors"
    hashes = F.sort_array(F.array_distinct(F.transform(anchors, lambda x: x["hash"])))
    return with_anchors(df, text_col, anchors).withColumn(out, F.slice(hashes, 1, KEPT)).drop(anchors)


def likeness(a: str, b: str) -> Column:
    """Share of common anchors, from 0 to 1, estimated from two fingerprint columns by the
    smallest hashes of their union. Two empty fingerprints are alike, an empty one and another not."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    both = F.size(F.array_intersect(F.array_intersect(a, b), least))
    return F.when(F.size(least) == 0, 1.0).otherwise(both / F.size(least))


def as_text(fingerprint: str) -> Column:
    """A fingerprint column as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")
