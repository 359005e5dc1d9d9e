"""How a topic is landed and taken up in micro-batches."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quillstream.schemas import TOPIC_RECORDS
from quillstream.sources.streams import land_in_order, landing_steps, topic_files_stream
from quillstream.streaming.window_log import WindowLog, rejects_table


def _records(spark, n):
    at = F.timestamp_seconds(F.lit(1_709_510_400) + F.col("id"))
    return spark.range(n).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), at.alias("timestamp"), F.lit("t").alias("topic"),
                                 F.lit(None).cast("binary").alias("key"), F.lit(b"x").alias("value")).to(TOPIC_RECORDS)


def _batches(topic, root):
    """The offsets that each micro-batch brings."""
    found = []
    q = topic.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).foreachBatch(
        lambda batch, _: found.append(sorted(r["offset"] for r in batch.collect())))
    q.start().awaitTermination()
    return found


def test_steps_grow_in_number_and_not_in_size(spark, tmp_path):
    records = _records(spark, 1000)
    steps, files = landing_steps(records, 3, step_rows=200, file_rows=50)
    assert (steps, files) == (5, 4)
    landed = land_in_order(records, str(tmp_path / "topic"), steps, files)
    batches = _batches(topic_files_stream(spark, landed, max_files_per_trigger=files), tmp_path)
    assert len(batches) == 5 and sum(batches, []) == list(range(1000))


def test_a_micro_batch_takes_a_limited_part_of_the_topic(spark, tmp_path):
    _records(spark, 30).repartition(3).write.parquet(str(tmp_path / "topic"))
    batches = _batches(topic_files_stream(spark, str(tmp_path / "topic"), max_bytes_per_trigger=1), tmp_path)
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(range(30))


def test_a_large_file_is_dealt_to_several_tasks(spark, tmp_path):
    # Numbers are no events, so all these made-up records are rejected: a file for each task that held some.
    records = _records(spark, 1000).withColumn("value", F.col("offset").cast("string").cast("binary")).coalesce(1)
    WindowLog(str(tmp_path))(records, 0)
    rows = [pq.read_metadata(f).num_rows for f in (tmp_path / "rejects").rglob("*.parquet")]
    assert rejects_table(spark, str(tmp_path)).count() == sum(rows) == 1000 and max(rows) < 250
