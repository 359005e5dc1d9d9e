"""Jobs that run user code or streaming state: service lookup, record translation,
the streaming hot-key summary, and result-table registration."""

import json
import os
import uuid
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstream.config import work_dir
from quillstream.operators.service import StaticReply, service_lookup as lookup, translate_records as translate
from quillstream.operators.snapshots import current_snapshot_row
from quillstream.schemas import COUNTER_COLUMNS, RESULT_COLUMNS
from quillstream.sources.streams import topic_files_stream
from quillstream.sources.tables import stat_snapshots, stored_results, table_path, window_results
from quillstream.streaming.hot_keys import HotKeySummary, heavy_keys, start_hot_keys
from quillstream.streaming.sinks import register_result_table as register

# Ship this module's functions to Python workers by value, so executors run them
# without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY = T.StructType([T.StructField("fetch_id", T.LongType())] + [T.StructField(c, T.LongType()) for c in COUNTER_COLUMNS])


def service_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window results with the statistics service's reply attached, the service opened once
    per task. The service here answers with the current snapshot record."""
    snap = current_snapshot_row(stat_snapshots(spark, tables_dir))
    record = {c: snap[c] for c in ["fetch_id", *COUNTER_COLUMNS]} if snap is not None else {}
    rows = window_results(spark, tables_dir).select("batch_id", "hash", "window_end")
    return lookup(rows, lambda: StaticReply(record), REPLY)


DECODED = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("tweet_hash", T.StringType()), T.StructField("tweet", T.StringType()),
    T.StructField("event_time", T.StringType()),
])


def decode_record(r: dict) -> dict:
    """A user translator: topic record → its decoded event fields (nulls when undecodable)."""
    out = {"partition": r["partition"], "offset": r["offset"]}
    try:
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
    except (TypeError, ValueError, UnicodeDecodeError):
        return out
    if isinstance(obj, dict):
        for k in ("tweet_hash", "tweet", "event_time"):
            v = obj.get(k)
            out[k] = None if v is None else (v if isinstance(v, str) else json.dumps(v))
    return out


def translate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records passed through a user-supplied Python translator, one row per record."""
    from quillstream.sources.tables import topic_records
    return translate(topic_records(spark, tables_dir).select("partition", "offset", "value"), decode_record, DECODED)


def approx_hot_keys_stream(spark: SparkSession, tables_dir: str, items: int = 50_000) -> DataFrame:
    """The topic read as a stream into a bounded frequency sketch; the heavy keys."""
    root = work_dir(spark, "hot-keys")
    q = start_hot_keys(topic_files_stream(spark, table_path(tables_dir, "topic_records")),
                       os.path.join(root, "summary"), os.path.join(root, "checkpoint"), items)
    q.awaitTermination()
    return heavy_keys(HotKeySummary(os.path.join(root, "summary"), items).latest(spark))


def register_result_table(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Land the stored results as the table's data, register the table, then register it
    again with recreation on; the rows survive. Without a ``name`` the table gets a new one."""
    name = name or f"tweet_results_{uuid.uuid4().hex[:12]}"
    root = work_dir(spark, "result-table")
    stored_results(spark, tables_dir).select(*RESULT_COLUMNS).write.parquet(root)
    register(spark, name, root)
    return register(spark, name, root, recreate=True).select(*RESULT_COLUMNS)
