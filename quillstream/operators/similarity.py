"""Exact Jaccard similarity join over word shingles, and connected components.

Candidates come from prefix filtering (Chaudhuri et al. 2006; Bayardo et al. 2007): with
shingles in one global order (rarest first), two sets with Jaccard >= t must share one
of the first ``|x| - ceil(t |x|) + 1`` shingles of each. Candidates are an equi-join on
those prefix shingles, which carry their sets, so that every candidate's similarity is
computed where it is found. No qualifying pair is missed and no cap on partners is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstream.config import saved
from quillstream.operators.components import connected_components as component_labels
from quillstream.functions.text import WHITESPACE_CLASS


#: Products of a threshold and a count may miss a whole number by this much.
ROUNDING = 1e-9


def shingles(text) -> F.Column:
    """Distinct shingles of three consecutive whitespace-separated words (the whole word
    list when shorter)."""
    def of(ws: F.Column) -> F.Column:
        tri = F.transform(F.sequence(F.lit(1), F.greatest(F.size(ws) - 2, F.lit(1))),
                          lambda i: F.array_join(F.slice(ws, i, 3), " "))
        return F.array_distinct(F.when(F.size(ws) < 3, F.array(F.array_join(ws, " "))).otherwise(tri))

    ws = F.filter(F.split(text, f"[{WHITESPACE_CLASS}]+"), lambda w: w != "")
    # As the argument of a function the words are split once, not once for every shingle.
    return F.get(F.transform(F.array(ws), of), F.lit(0))


def shingle_sets(texts: DataFrame, text: str = "text") -> DataFrame:
    """``id, text, shingles``: each row of ``texts`` under a number, with 64-bit hashes of its shingles."""
    hashed = F.array_distinct(F.transform(shingles(F.col(text)), lambda s: F.xxhash64(s)))
    return saved(texts.select(F.monotonically_increasing_id().alias("id"), F.col(text).alias("text"),
                              hashed.alias("shingles")), "shingle-sets")


def similar_sets(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``a, b, similarity``: every two ids of ``sets`` (``id, shingles``) whose Jaccard similarity is at
    least ``threshold``, once."""
    held = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    # Shingles that only one set holds are rarer than all others and lead nowhere.
    ordered = held.join(common, "shingle").groupBy("id").agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("holders", "shingle")))["shingle"].alias("common"))
    prefix = F.size("common") - F.ceil(F.col("n") * F.lit(threshold) - ROUNDING).cast("int") + 1
    lists = saved(ordered.filter(prefix > 0).select(
        "id", "n", "common", F.posexplode(F.slice("common", F.lit(1), prefix)).alias("at", "shingle"))
        .withColumn("left", F.size("common") - F.col("at")), "prefixes")

    a = lists.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "common", "left")])
    b = lists.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "common", "left")])
    comparable = F.least("n_a", "n_b") >= F.lit(threshold) * F.greatest("n_a", "n_b") - ROUNDING
    # All that two sets share comes at or after the first shingle they share.
    most = F.least("left_a", "left_b")
    enough = most >= F.lit(threshold) * (F.col("n_a") + F.col("n_b") - most) - ROUNDING * F.col("n_a")
    met = a.join(b, "shingle").filter((F.col("id_a") < F.col("id_b")) & comparable & enough)
    # A pair meets at each prefix shingle it shares and counts at the first.
    first = F.filter(F.array(F.array_intersect("common_a", "common_b")), lambda x: x[0] == F.col("shingle"))
    shared = met.select("id_a", "id_b", "n_a", "n_b", F.explode(first).alias("shared"))
    similarity = F.size("shared") / (F.col("n_a") + F.col("n_b") - F.size("shared"))
    return shared.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), similarity.alias("similarity")) \
        .filter(F.col("similarity") >= F.lit(threshold) - ROUNDING)


def similar_pairs(texts: DataFrame, text: str = "text", threshold: float = 0.8) -> DataFrame:
    """All pairs ``text_a < text_b`` with Jaccard similarity of shingle sets >= threshold."""
    sets = shingle_sets(texts, text)
    pairs = saved(similar_sets(sets, threshold), "similar-sets")
    one = sets.select(F.col("id").alias("a"), F.col("text").alias("ta"))
    two = sets.select(F.col("id").alias("b"), F.col("text").alias("tb"))
    return pairs.join(one, "a").join(two, "b").filter("ta <> tb").select(
        F.least("ta", "tb").alias("text_a"), F.greatest("ta", "tb").alias("text_b"), "similarity")


def similar_groups(texts: DataFrame, text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``text, cluster, size``: each text's group, connected through chains of similar pairs and named
    by its smallest text. Texts without a similar one are groups of their own."""
    sets = shingle_sets(texts, text)
    labels = saved(component_labels(similar_sets(sets, threshold)), "similar-labels").withColumnRenamed("node", "id")
    grouped = saved(sets.select("id", "text").join(labels, "id", "left"), "grouped-texts")
    linked = grouped.filter("component is not null")
    groups = linked.groupBy("component").agg(F.min("text").alias("cluster"), F.count(F.lit(1)).alias("size"))
    alone = grouped.filter("component is null").select("text", F.col("text").alias("cluster"), F.lit(1).cast("long").alias("size"))
    return linked.join(groups, "component").select("text", "cluster", "size").unionByName(alone)


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "v") -> DataFrame:
    """Label each vertex with the smallest vertex of its component (``v, component``).

    Vertices without edges label themselves.
    """
    labels = component_labels(edges).withColumnRenamed("node", "v")
    out = vertices.select(F.col(vertex).alias("v")).join(labels, "v", "left")
    return out.select(F.col("v").alias(vertex), F.coalesce("component", "v").alias("component"))
