"""Deduplication: repeated line deliveries, resent topic records, repeated snapshot fetches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_delivery(lines: DataFrame, ties: Sequence[str] = ("collector", "line")) -> DataFrame:
    """One row per ``seq``: the delivery with the earliest ``ingest_ts``, then the smallest
    ``ties`` columns (binary order). ``min_by`` aggregates partially on each map task, so a
    replayed source costs one small shuffle keyed by seq."""
    cols = lines.columns
    picked = lines.groupBy("seq").agg(
        F.min_by(F.struct(*[c for c in cols if c != "seq"]), F.struct("ingest_ts", *ties)).alias("_r"))
    # The key itself, not a copy from the row, so that later steps know how the rows are dealt.
    return picked.select(*[F.col(c) if c == "seq" else F.col("_r").getField(c).alias(c) for c in cols])


def resent_event_groups(events: DataFrame) -> DataFrame:
    """One row per distinct decoded (tweet_hash, tweet, event_time): the copy with the
    earliest broker timestamp, then lowest partition and offset, and ``copies``."""
    keys = ["tweet_hash", "tweet", "event_time"]
    g = events.groupBy(*keys).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select(*keys, F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"), "copies")


def drop_repeated_fetches(snapshots: DataFrame) -> DataFrame:
    """Successful fetches (status 200, payload not null) in (fetched_at, fetch_id) order,
    keeping a fetch unless its payload equals the previous kept one; ``repeats`` counts the
    following fetches dropped as its copies.

    A payload equal to the previous fetch's is equal to the previous kept one too (a
    dropped fetch carries its kept predecessor's payload), so a run of equal payloads
    collapses to its first fetch.
    """
    ok = snapshots.filter((F.col("http_status") == 200) & F.col("payload").isNotNull())
    # One task puts all fetches in order; of the payloads it sees only digests.
    w = Window.orderBy("fetched_at", "fetch_id")
    digests = ok.select("fetch_id", "fetched_at", F.sha2("payload", 256).alias("digest"))
    marked = digests.withColumn("_new", F.when(F.lag("digest").over(w) == F.col("digest"), 0).otherwise(1))
    runs = marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    kept = runs.groupBy("_run").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("k"), (F.count("*") - 1).alias("repeats"))
    return ok.join(kept.select("k.fetch_id", "repeats"), "fetch_id").select("fetch_id", "fetched_at", "payload", "repeats")
