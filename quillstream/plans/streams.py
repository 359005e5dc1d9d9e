"""Jobs that run as streams over landed files until the input is exhausted, and read back what
they wrote."""

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstream.config import work_dir
from quillstream.functions.events import valid_events
from quillstream.schemas import TOPIC_RECORDS
from quillstream.sources.streams import land_in_order, landing_steps, line_files_stream, line_text_stream, topic_files_stream
from quillstream.sources.tables import table_path, topic_records
from quillstream.streaming.jobs import start_aggregate, start_collect, start_collect_once
from quillstream.streaming.live_windows import emitted_windows, start_windows
from quillstream.streaming.positions import PositionIndex, start_position_index, whole_runs
from quillstream.streaming.sinks import read_log, replace_table
from quillstream.streaming.window_log import closed_windows, late_records, result_table


def collect_lines_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One published event per source position: the earliest delivery, with its seq as event id."""
    root = work_dir(spark, "collect-once")
    topic = os.path.join(root, "topic")
    start_collect_once(line_files_stream(spark, table_path(tables_dir, "raw_lines")), topic,
                       os.path.join(root, "checkpoint")).awaitTermination()
    events = valid_events(read_log(spark, topic, TOPIC_RECORDS))
    return events.select(F.col("offset").alias("event_id"), "tweet_hash", "tweet", "event_time")


def collect_text(spark: SparkSession, text_dir: str, root: str) -> DataFrame:
    """Publish the lines of a folder of text files, stamped with the time of reading. Returns the
    events of the topic under ``root``; a second run there adds only new files."""
    topic = os.path.join(root, "topic")
    start_collect(line_text_stream(spark, text_dir), topic, os.path.join(root, "checkpoint")).awaitTermination()
    events = valid_events(spark.read.schema(TOPIC_RECORDS).parquet(topic))
    return events.select("tweet_hash", "tweet", "event_time", "value")


def collect_lines_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON event per received line (repeats kept), published to a topic folder and read back."""
    root = work_dir(spark, "collect")
    topic = os.path.join(root, "topic")
    start_collect(line_files_stream(spark, table_path(tables_dir, "raw_lines")), topic,
                  os.path.join(root, "checkpoint")).awaitTermination()
    events = valid_events(spark.read.schema(TOPIC_RECORDS).parquet(topic))
    return events.select(F.col("offset").alias("seq"), "tweet_hash", "tweet", "event_time", "value")


def aggregate_topic(spark: SparkSession, topic: DataFrame, snapshots_path: str, root: str,
                    delay: str = "0 seconds") -> tuple[DataFrame, DataFrame]:
    """Aggregate a stream of topic records until it is exhausted. Returns the keyed result table and
    the report of late records: for each batch, how many came behind a watermark of ``delay``."""
    result = os.path.join(root, "result")
    start_aggregate(spark, topic, snapshots_path, result, os.path.join(root, "checkpoint")).awaitTermination()
    return result_table(spark, result), replace_table(late_records(spark, result, delay), os.path.join(root, "late"))


def aggregate_topic_to_results(spark: SparkSession, tables_dir: str, delay: str = "0 seconds") -> DataFrame:
    """The whole topic, in the order of its arrival, aggregated into the keyed result table with
    current counters. Records that do not decode go to the rejects table beside it, and the number
    of late ones to the report."""
    root = work_dir(spark, "aggregate")
    records = topic_records(spark, tables_dir)
    steps, files = landing_steps(records, 3)
    landed = land_in_order(records, os.path.join(root, "topic"), steps, files)
    topic = topic_files_stream(spark, landed, max_files_per_trigger=files)
    return aggregate_topic(spark, topic, table_path(tables_dir, "stat_snapshots"), root, delay)[0]


def emit_windows_on_close(spark: SparkSession, tables_dir: str, delay: str = "0 seconds") -> DataFrame:
    """The aggregation as a live job: each text's 20-second window is emitted once, when the latest
    event time less ``delay`` has reached its end. Windows that are still open give no row."""
    root = work_dir(spark, "live-windows")
    records = topic_records(spark, tables_dir)
    steps, files = landing_steps(records, 4)
    landed = land_in_order(records, os.path.join(root, "topic"), steps, files)
    start_windows(topic_files_stream(spark, landed, max_files_per_trigger=files), os.path.join(root, "windows"),
                  os.path.join(root, "checkpoint"), delay).awaitTermination()
    return emitted_windows(spark, os.path.join(root, "windows"))


def received_ranges(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Maximal runs of source positions that a stream of lines has brought."""
    root = work_dir(spark, "positions")
    start_position_index(lines, os.path.join(root, "index"), os.path.join(root, "checkpoint")).awaitTermination()
    return whole_runs(PositionIndex(os.path.join(root, "index")).ranges(spark))


def aggregate_with_restart(spark: SparkSession, topic_path: str, snapshots_path: str, root: str,
                           stop_after_batches: int = 2, files_per_batch: int = 1) -> DataFrame:
    """Run the streaming aggregation over a folder of topic files, stop it once
    ``stop_after_batches`` micro-batches have completed, then resume it on the same
    checkpoint until the input is exhausted. Returns the keyed result table.

    A batch interrupted by the stop is replayed on resume under the same batch id, and
    the sink replaces that batch's output, so nothing is counted twice.
    """
    result = os.path.join(root, "result")

    def start():
        topic = topic_files_stream(spark, topic_path, max_files_per_trigger=files_per_batch)
        return start_aggregate(spark, topic, snapshots_path, result, os.path.join(root, "checkpoint"))

    first = start()
    while first.isActive:
        progress = first.lastProgress
        if progress is not None and progress["batchId"] + 1 >= stop_after_batches:
            break
        time.sleep(0.1)
    if first.exception():
        raise first.exception()
    first.stop()
    start().awaitTermination()
    return result_table(spark, result)


def restart_aggregate_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregation stopped midway and resumed, over the topic landed in several files."""
    root = work_dir(spark, "restart")
    landed = os.path.join(root, "topic")
    records = topic_records(spark, tables_dir)
    steps, files = landing_steps(records, 3)
    files = max(4, files)
    records.repartition(steps * files).write.parquet(landed)
    return aggregate_with_restart(spark, landed, table_path(tables_dir, "stat_snapshots"),
                                  os.path.join(root, "run"), files_per_batch=files)


def windows_closed_by(spark: SparkSession, topic_path: str, snapshots_path: str, root: str,
                      delay: str = "0 seconds") -> DataFrame:
    """Aggregate a topic and return the windows that its watermark has closed. The watermark follows
    the partitions that still bring events, so a silent one holds no window open."""
    start_aggregate(spark, topic_files_stream(spark, topic_path), snapshots_path, os.path.join(root, "result"),
                    os.path.join(root, "checkpoint")).awaitTermination()
    return closed_windows(spark, os.path.join(root, "result"), delay)


def collect_while_aggregating(spark: SparkSession, lines: DataFrame, snapshots_path: str, root: str) -> DataFrame:
    """Both stages at the same time, linked by a topic folder: one job publishes received lines as
    events, the other aggregates whatever the topic has. Returns the keyed result table once all
    lines are in it. Each stage has its own checkpoint, so a second run goes on where either stood."""
    topic, result = os.path.join(root, "topic"), os.path.join(root, "result")
    collect = start_collect(lines, topic, os.path.join(root, "collect-checkpoint"))

    def aggregate(trigger: dict):
        return start_aggregate(spark, topic_files_stream(spark, topic), snapshots_path, result,
                               os.path.join(root, "aggregate-checkpoint"), trigger)

    # The topic exists from the first finished batch on.
    while collect.isActive and not collect.recentProgress:
        time.sleep(0.05)
    if collect.isActive:
        running = aggregate({"processingTime": "1 second"})
        collect.awaitTermination()
        running.processAllAvailable()
        running.stop()
    elif collect.exception():
        raise collect.exception()
    aggregate({"availableNow": True}).awaitTermination()  # what came while the running job was stopped
    return result_table(spark, result)


def collect_and_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received lines published to a topic folder while they are aggregated into the keyed results."""
    return collect_while_aggregating(spark, line_files_stream(spark, table_path(tables_dir, "raw_lines")),
                                     table_path(tables_dir, "stat_snapshots"), work_dir(spark, "collect-and-aggregate"))


def collect_then_aggregate(spark: SparkSession, lines_path: str, snapshots_path: str, root: str) -> DataFrame:
    """Both streaming stages linked by a topic folder: received lines are published as
    events, and the topic is aggregated into the keyed result table. Each stage has its
    own checkpoint, so either can be stopped and resumed independently."""
    topic = os.path.join(root, "topic")
    start_collect(line_files_stream(spark, lines_path), topic, os.path.join(root, "collect-checkpoint")).awaitTermination()
    start_aggregate(spark, topic_files_stream(spark, topic), snapshots_path, os.path.join(root, "result"),
                    os.path.join(root, "aggregate-checkpoint")).awaitTermination()
    return result_table(spark, os.path.join(root, "result"))
