"""PageRank over a weighted undirected graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstream.config import saved


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             check_every: int = 3) -> DataFrame:
    """Scores summing to 1: uniform teleport, each node spreading its score over its
    edges in proportion to weight, nodes without edges spreading uniformly.

    ``nodes``: ``node``; ``edges``: ``a, b, w`` (undirected, one row per pair). Nodes without
    edges all hold the same score, which follows from their number. A round is one join and one
    aggregation, and is written, so that the lineage stays one round long.

    Links in both directions make PageRank a symmetric problem, so Chebyshev's method applies: each
    round's scores are carried on beyond the plain step, by a factor that depends on ``damping``
    alone. That takes about 40 rounds where plain steps take 130. The scores returned are those of a
    plain step whose L1 change is below ``tol``, measured every ``check_every`` rounds.
    """
    nodes = saved(nodes, "rank-nodes")
    edges = saved(edges, "rank-edges")
    directed = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w"))
    out_w = directed.groupBy("src").agg(F.sum("w").alias("w_out"))
    links = saved(directed.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")), "rank-links")
    n_total = nodes.count()
    if n_total == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    linked = links.select(F.col("src").alias("node")).distinct()
    n_linked = linked.count()
    # What every node gets besides its links: the teleport and the share of nodes without edges.
    base = (1.0 - damping) / (n_total - damping * (n_total - n_linked))
    start = F.lit(base / (1.0 - damping))
    ranks = saved(linked.select("node", start.alias("r"), start.alias("before"), start.alias("step")), "ranks")
    factor, rounds = 1.0, 0
    while n_linked:
        # Every linked node has a link from another one, so none is missing among the sums.
        steps = links.join(ranks.select(F.col("node").alias("src"), "r"), "src").groupBy(F.col("dst").alias("node")).agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.col("r"))).alias("step"))
        ranks = saved(ranks.drop("step").join(steps, "node").select(
            "node", (F.col("before") + F.lit(factor) * (F.col("step") - F.col("before"))).alias("r"),
            F.col("r").alias("before"), "step"), "ranks")
        rounds += 1
        factor = 1.0 / (1.0 - damping ** 2 * factor / (2.0 if rounds == 1 else 4.0))
        if rounds % check_every == 0 and ranks.agg(F.sum(F.abs(F.col("step") - F.col("before")))).first()[0] < tol:
            break
    return nodes.join(ranks, "node", "left").select("node", F.coalesce("step", F.lit(base)).alias("score"))
