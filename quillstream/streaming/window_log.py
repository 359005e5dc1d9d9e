"""Windows of a stream, kept as one part per micro-batch and merged when they are read.

A part holds the texts that its batch brought to a window, with their times and places in the
topic. The merged window is therefore the same whatever the order in which records arrive, and a
record that comes hours late still joins its window. A silent topic partition holds nothing back.
"""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstream.functions.events import decode_events, with_reasons
from quillstream.operators.windows import WINDOW
from quillstream.schemas import COUNTER_COLUMNS, REJECTS, RESULT_COLUMNS
from quillstream.streaming.sinks import compacted_log, finished_batches, read_log, write_batch, write_version

_ITEM = T.StructType([
    T.StructField("t", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("event_time", T.StringType()),
])
PARTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("hash", T.StringType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("last_event", T.TimestampType()),
        T.StructField("items", T.ArrayType(_ITEM)),
    ]
    + [T.StructField(c, T.LongType()) for c in COUNTER_COLUMNS]
)

#: Into how many tasks for each core of the cluster a batch is dealt.
TASKS_PER_CORE = 4


def window_parts(events: DataFrame) -> DataFrame:
    """What a batch of decoded events adds to each (key, 20-second window)."""
    item = F.struct(F.col("event_ts").alias("t"), "partition", "offset", "tweet", "event_time")
    parts = events.groupBy(F.col("tweet_hash").alias("hash"), F.window("event_ts", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.max("event_ts").alias("last_event"), F.collect_list(item).alias("items"))
    return parts.select("hash", F.col("w.end").alias("window_end"), "n", "last_event", "items")


class WindowLog:
    """``foreachBatch`` callback that adds a batch of topic records to the log under ``root``.

    ``enrich`` attaches the counters that are current when the batch runs. Records that do not
    decode go to a table of their own, with the reason.
    """

    def __init__(self, root: str, enrich: Callable[[DataFrame], DataFrame] = lambda parts: parts):
        self.root, self.enrich = root, enrich

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A task would hold whole files of records, several times as large once decoded.
        dealt = batch.repartition(TASKS_PER_CORE * batch.sparkSession.sparkContext.defaultParallelism, "value")
        decoded = decode_events(dealt).persist()  # read and decoded once for both tables
        write_batch(with_reasons(decoded), _rejects_root(self.root), batch_id)
        write_batch(self.enrich(window_parts(decoded.filter("reject_reason is null"))), self.root, batch_id)
        decoded.unpersist()


def _rejects_root(root: str) -> str:
    return os.path.join(root, "rejects")


def rejects_table(spark: SparkSession, root: str) -> DataFrame:
    """Records that did not decode, from all batches so far."""
    return read_log(spark, _rejects_root(root), REJECTS).drop("batch_id")


def merged_windows(parts: DataFrame) -> DataFrame:
    """One row per key and window, with the counters of the last batch that added to it."""
    return parts.groupBy("hash", "window_end").agg(
        F.max("batch_id").alias("batch_id"), F.sum("n").alias("n"), F.max("last_event").alias("last_event"),
        F.array_sort(F.flatten(F.collect_list("items"))).alias("items"),
        F.max_by(F.struct(*COUNTER_COLUMNS), "batch_id").alias("counters")).select("*", "counters.*").drop("counters")


def _latest(spark: SparkSession, root: str) -> DataFrame:
    parts = compacted_log(spark, root, PARTS)
    # Each key's latest window is found without its texts, and only its own parts are merged.
    latest = parts.groupBy(F.col("hash").alias("_hash")).agg(F.max("window_end").alias("_end"))
    own = F.col("hash").eqNullSafe(F.col("_hash")) & (F.col("window_end") == F.col("_end"))
    return merged_windows(parts.join(latest, own, "left_semi"))


def _with_texts(windows: DataFrame) -> DataFrame:
    return windows.withColumns({"content": F.col("items.tweet"), "timestamp": F.col("items")[0]["event_time"]})


def result_table(spark: SparkSession, root: str) -> DataFrame:
    """The keyed result table: each key's latest window so far."""
    return _with_texts(_latest(spark, root)).select(*RESULT_COLUMNS)


def compact(spark: SparkSession, root: str) -> None:
    """Merge the batches so far into each key's latest window. Older windows can never become a
    key's latest again, so late records lose nothing by it."""
    done = finished_batches(spark, root)
    if done:
        write_version(_latest(spark, root), root, done[-1])


def closed_windows(spark: SparkSession, root: str, delay: str = "0 seconds") -> DataFrame:
    """All windows that end at or before the watermark: the latest event time over all topic
    partitions, less ``delay``."""
    parts = read_log(spark, root, PARTS)
    newest = parts.agg(F.max("last_event")).first()[0]
    closed = parts.filter(F.col("window_end") <= F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {delay}"))
    return _with_texts(merged_windows(closed)).select("hash", "window_end", "n", "content", "timestamp")


def late_records(spark: SparkSession, root: str, delay: str = "0 seconds") -> DataFrame:
    """Per batch, how many records came behind the watermark, over the whole run.

    The watermark of a batch is the latest event time of all earlier batches, less ``delay``.
    The records are in their windows all the same. Returns ``batch_id, records, late``.
    """
    parts = read_log(spark, root, PARTS).select("batch_id", "window_end", "n", "last_event")
    # One row per batch, so this ordered pass stays small.
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = parts.groupBy("batch_id").agg(F.max("last_event").alias("newest")).select(
        "batch_id", (F.max("newest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    late = F.when(F.col("window_end") <= F.col("watermark"), F.col("n")).otherwise(0)
    return parts.join(marks, "batch_id").groupBy("batch_id").agg(F.sum("n").alias("records"), F.sum(late).alias("late"))
