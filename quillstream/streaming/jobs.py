"""The streaming jobs: collect (lines → topic) and aggregate (topic → keyed results).

Both keep offsets in a checkpoint folder, so a stopped job resumes where it left off: no record
is read twice or skipped. A checkpoint and the output of its job belong together.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstream.functions.events import encode_event
from quillstream.functions.text import clean_text, content_hash
from quillstream.functions.timefmt import utc_text
from quillstream.operators.dedupe import first_delivery
from quillstream.operators.snapshots import attach_current
from quillstream.schemas import STAT_SNAPSHOTS, TOPIC_RECORDS
from quillstream.streaming.positions import PositionIndex
from quillstream.streaming.sinks import finished_batches, read_log, write_batch
from quillstream.streaming.window_log import WindowLog

TOPIC = "posts"


def topic_rows(lines: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Lines → topic rows (``partition, offset, timestamp, topic, key, value``).

    The file-backed topic has one partition whose offsets are the source positions, so
    consumers ordering by (event time, partition, offset) see arrival order. Lines from text
    or a socket have no position, and their offset is null.
    """
    seq = F.col("seq") if "seq" in lines.columns else F.lit(None)
    # Cleaned in a step of its own, so that hashing does not clean every line again.
    cleaned = lines.select(seq.cast("long").alias("offset"), "ingest_ts", clean_text("line").alias("tweet"))
    event = F.struct(content_hash("tweet").alias("tweet_hash"), "tweet", utc_text("ingest_ts").alias("event_time"))
    return cleaned.select(
        F.lit(0).cast("int").alias("partition"), "offset",
        F.current_timestamp().alias("timestamp"), F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"), encode_event(event).alias("value"))


def start_collect(lines: DataFrame, topic_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish every received line as a JSON event into a Parquet topic folder.

    The file sink commits each micro-batch through its metadata log, so a restarted job
    neither loses nor duplicates events.
    """
    w = topic_rows(lines).writeStream.format("parquet").option("path", topic_dir).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


class PublishOnce:
    """``foreachBatch`` callback that publishes each source position once, however late it is
    delivered again. The positions published so far are kept as ranges beside the topic, so a batch
    reads none of the events of earlier ones."""

    def __init__(self, root: str):
        self.root, self.published = root, PositionIndex(os.path.join(root, "positions"))

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        if batch_id not in finished_batches(spark, self.root):
            write_batch(topic_rows(self.published.unseen(first_delivery(lines), batch_id)), self.root, batch_id)
        if not self.published.holds(spark, batch_id):  # a replayed batch may lack only this
            events = read_log(spark, self.root, TOPIC_RECORDS).filter(F.col("batch_id") == batch_id)
            self.published.add(events.select(F.col("offset").alias("seq"), F.col("timestamp").alias("ingest_ts")), batch_id)


def start_collect_once(lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish each line once by its ``seq``: the earliest delivery of the batch that brings it first."""
    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(PublishOnce(root))
    return w.trigger(**(trigger or {"availableNow": True})).start()


def start_collect_kafka(lines: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish events to a Kafka topic (values only, no key; at least once)."""
    return (topic_rows(lines).select("value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def current_counters(spark: SparkSession, snapshots_path: str):
    """Enrichment read afresh for each micro-batch: a new landed snapshot is seen by the
    next batch."""
    def enrich(batch: DataFrame) -> DataFrame:
        snaps = spark.read.schema(STAT_SNAPSHOTS).parquet(snapshots_path)
        return attach_current(batch, snaps)
    return enrich


def start_aggregate(spark: SparkSession, topic: DataFrame, snapshots_path: str, result_root: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Aggregate the topic into the window log under ``result_root``, with current counters.
    ``quillstream.streaming.window_log`` reads its results, rejects and late counts."""
    sink = WindowLog(result_root, enrich=current_counters(spark, snapshots_path))
    w = topic.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return w.trigger(**(trigger or {"availableNow": True})).start()
