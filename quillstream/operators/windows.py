"""Event-time grouping: tumbling and sliding windows, sessions, latest-per-key, partial merges.

All groupings aggregate with Spark's partial (map-side) aggregation, so a hot key is
reduced on each map task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstream.functions.timefmt import floor_to

WINDOW = "20 seconds"


def _ordered_item(ts: str, order: Sequence[str], text: str, time_text: str) -> Column:
    return F.struct(
        F.col(ts).alias("t"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
        F.col(text).alias("x"), F.col(time_text).alias("tt"),
    )


def window_groups(events: DataFrame, key: str = "tweet_hash", ts: str = "event_ts",
                  order: Sequence[str] = ("partition", "offset"), text: str = "tweet",
                  time_text: str = "event_time", duration: str = WINDOW) -> DataFrame:
    """Group events by key and epoch-aligned tumbling window.

    Returns ``key, window_start, window_end, n, content, timestamp`` where ``content`` holds the
    texts ordered by (event time, *order), nulls kept, and ``timestamp`` is the time text
    of the first of them. Empty windows give no row.
    """
    items = F.array_sort(F.collect_list(_ordered_item(ts, order, text, time_text)))
    grouped = events.groupBy(F.col(key), F.window(ts, duration).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), items.alias("items"))
    return grouped.select(
        F.col(key),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n",
        F.transform("items", lambda i: i["x"]).alias("content"),
        F.col("items")[0]["tt"].alias("timestamp"),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (lexicographic). All columns kept.

    Uses ``max_by`` over a struct, a declarative aggregate with a partial phase, so each map
    task keeps one candidate per key and a hot key cannot overload one reducer.
    """
    cols = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row").getField(c).alias(c) for c in df.columns])


def latest_text_window(events: DataFrame, key: str = "tweet_hash", ts: str = "event_ts",
                       order: Sequence[str] = ("partition", "offset"), text: str = "tweet",
                       time_text: str = "event_time", duration: str = WINDOW) -> DataFrame:
    """Each key's latest window, where all events of a key have the same text.

    Returns ``key, window_start, window_end, n, content, timestamp`` as ``window_groups`` does. Only
    a count and the first event of each window are kept, so a hot key's events never meet.
    """
    counts = events.groupBy(F.col(key), F.window(ts, duration).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.min(_ordered_item(ts, order, text, time_text)).alias("first"))
    latest = latest_per_key(counts, [key], ["w.start"])
    return latest.select(
        key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n",
        F.array_repeat("first.x", F.col("n").cast("int")).alias("content"), F.col("first.tt").alias("timestamp"))


def merge_partials(rows: DataFrame, keys: Sequence[str] = ("hash", "window_end")) -> DataFrame:
    """Merge several partial results of one (hash, window) into one row.

    Exact repeats are dropped first; contents are concatenated in batch_id order, each
    list keeping its own order; ``timestamp`` comes from the lowest batch.
    """
    distinct = rows.dropDuplicates()
    part = F.struct(F.col("batch_id").alias("b"), F.col("content").alias("c"), F.col("timestamp").alias("ts"))
    merged = distinct.groupBy(*keys).agg(
        F.array_sort(F.collect_list(part)).alias("parts_"),
        F.count(F.lit(1)).alias("parts"),
        F.countDistinct("batch_id").alias("batches"),
    )
    return merged.select(
        *keys,
        F.flatten(F.transform("parts_", lambda p: F.coalesce(p["c"], F.array().cast("array<string>")))).alias("content"),
        F.col("parts_")[0]["ts"].alias("timestamp"),
        "parts", "batches",
    )


def sliding_counts(events: DataFrame, key: str, ts: str, length: str, slide: str) -> DataFrame:
    """Records per key in every sliding window [s, s + length) holding at least one. ``length`` is a
    multiple of ``slide``: records are counted per slide once, and the counts are then added up."""
    steps = events.groupBy(F.col(key), F.window(ts, slide).alias("w")).agg(F.count(F.lit(1)).alias("n")) \
        .select(key, F.col("w.start").alias("_step"), "n")
    return (
        steps.groupBy(F.col(key), F.window("_step", length, slide).alias("w"))
        .agg(F.sum("n").alias("records"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")
    )


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: float,
             order: Sequence[str] = (), text: str | None = None) -> DataFrame:
    """Split each key's events into bursts: a new one starts when the gap to the previous
    event exceeds ``gap_seconds`` (a gap of exactly that continues the burst).

    Events in one time cell as long as the gap always share a burst, so each (key, cell) is first
    reduced to one row. Only these rows are put in order, however many events a hot key has.
    Returns ``key, burst_start, last_event, records`` and ``first_text`` when ``text`` is given.
    """
    gap = int(round(gap_seconds * 1_000_000))
    us = F.unix_micros(F.col(ts))
    first = F.struct(us.alias("t"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                     (F.col(text) if text else F.lit(None).cast("string")).alias("x"))
    cells = events.groupBy(F.col(key), floor_to(F.col(ts), max(gap, 1)).alias("_cell")).agg(
        F.min(us).alias("s"), F.max(us).alias("e"), F.count(F.lit(1)).alias("n"), F.min(first).alias("f"))
    in_order = Window.partitionBy(key).orderBy("s")
    starts = F.when((F.col("s") - F.lag("e").over(in_order)) <= gap, 0).otherwise(1)
    bursts = (
        cells.withColumn("_new", starts)
        .withColumn("_burst", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "_burst")
        .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("records"), F.min("f").alias("f"))
    )
    return bursts.select(
        F.col(key), F.timestamp_micros("s").alias("burst_start"), F.timestamp_micros("e").alias("last_event"),
        F.col("records").cast("long").alias("records"), F.col("f")["x"].alias("first_text"),
    )
