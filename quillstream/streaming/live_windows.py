"""Windows that a running job emits once, when event time has passed their end.

Spark's watermark follows the latest event time read, less a settable delay. Open windows are kept
in the state store and forgotten when they are emitted, so state holds no more than the windows of
the delay. Records that come after their window was emitted are left out, and can be counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstream.functions.events import valid_events
from quillstream.operators.windows import WINDOW, window_groups

EMITTED = "tweet_hash string, window_start timestamp, window_end timestamp, content array<string>, timestamp string"


def start_windows(topic: DataFrame, log_dir: str, checkpoint: str, delay: str = "0 seconds",
                  trigger: dict | None = None) -> StreamingQuery:
    """Append each text's 20-second window to the results log in ``log_dir`` as soon as the watermark
    reaches its end.

    ``topic`` is a stream of topic records. A restarted job goes on with the windows that were open,
    and the log's own record of finished batches keeps it from adding a window twice.
    """
    events = valid_events(topic).withWatermark("event_ts", delay)
    emitted = window_groups(events).select("tweet_hash", "window_start", "window_end", "content", "timestamp")
    w = emitted.writeStream.outputMode("append").format("parquet").option("path", log_dir)
    return w.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def emitted_windows(spark: SparkSession, log_dir: str) -> DataFrame:
    """The windows that the job has emitted so far."""
    return spark.read.schema(EMITTED).parquet(log_dir)


def dropped_records(topic: DataFrame, emitted: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Records that came too late for their window: ``tweet_hash, window_start, dropped``, a row for
    each window that lacks some.

    ``topic`` holds the records that the job has read, as a batch. Whatever belongs to a window
    before the watermark and is not in the log was dropped; later windows are still open.
    """
    events = valid_events(topic)
    newest = events.agg(F.max("event_ts")).first()[0]
    counted = events.groupBy("tweet_hash", F.window("event_ts", WINDOW).alias("w")).agg(F.count("*").alias("n")) \
        .select("tweet_hash", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    closed = counted.filter(F.col("window_end") <= F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {delay}"))
    held = emitted.select("tweet_hash", "window_start", F.size("content").alias("held"))
    return closed.join(held, ["tweet_hash", "window_start"], "left").select(
        "tweet_hash", "window_start", (F.col("n") - F.coalesce("held", F.lit(0))).alias("dropped")).filter("dropped > 0")
