"""Whole jobs on small made-up tables, with the rows they must return."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from quillstream.plans import topic
from quillstream.schemas import COUNTER_COLUMNS, RAW_LINES, RESULT, STAT_SNAPSHOTS, TOPIC_RECORDS, WINDOW_RESULTS
from quillstream.streaming.sinks import AppendSink, export_by_day, land_lines, replace_table

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
NULLS = [None] * len(COUNTER_COLUMNS)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def record(offset, key, event, broker, tweet="x", partition=0):
    """A topic record; ``event`` is a number of seconds or the time as written."""
    when = at(event).strftime("%Y-%m-%d %H:%M:%S") if isinstance(event, (int, float)) else event
    value = json.dumps({"tweet_hash": key, "tweet": tweet, "event_time": when}).encode()
    return partition, offset, at(broker), "posts", None, bytearray(value)


def snapshot(fetch, seconds, cases, status=200):
    return fetch, at(seconds), status, json.dumps([{"TotalCases": cases}])


@pytest.fixture
def tables(spark, tmp_path):
    """Writes tables, each given by name as its rows, and returns their folder."""
    schemas = {"raw_lines": RAW_LINES, "topic_records": TOPIC_RECORDS, "stat_snapshots": STAT_SNAPSHOTS,
               "stored_results": RESULT, "window_results": WINDOW_RESULTS}

    def write(**rows):
        for name, data in rows.items():
            spark.createDataFrame(data, schemas[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_late_row_audit(spark, tables):
    # The window of second 5 ends at 20: late only once an earlier record has reached 20.
    where = tables(topic_records=[record(0, "a", 19, 0), record(1, "b", 5, 1), record(2, "c", 20, 2),
                                  record(3, "d", 5, 3), record(4, "e", 100, 200), record(5, "f", 79, 300)])
    assert rows(topic.late_row_audit(spark, where), "offset", "lateness_ms") == [(3, 15000), (5, 21000)]
    assert rows(topic.late_row_audit(spark, where, delay_seconds=1), "offset", "lateness_ms") == [(5, 20000)]


def test_session_bursts_chain_over_the_hour(spark, tables):
    seconds = [3570, 3600, 3630, 3661]  # gaps of 30, 30 and 31 seconds, over a full hour
    where = tables(topic_records=[record(k, "a", s, s, f"t{k}") for k, s in enumerate(seconds)])
    got = topic.session_bursts(spark, where).selectExpr("unix_seconds(burst_start) s", "unix_seconds(burst_end) e", "*")
    start = int(T0.timestamp())
    assert rows(got, "s", "e", "records", "first_tweet") == [
        (start + 3570, start + 3660, 3, "t0"), (start + 3661, start + 3691, 1, "t3")]


def test_written_tables_replace_what_they_should(spark, tmp_path):
    day = lambda text, n: spark.createDataFrame([(n, dt.date.fromisoformat(text) if text else None)], "n long, day date")
    path = str(tmp_path / "days")
    export_by_day(day("2024-03-04", 1).union(day("2024-03-05", 2)).union(day(None, 3)), path)
    assert rows(export_by_day(day("2024-03-05", 9), path), "n") == [(1,), (3,), (9,)]
    lines = spark.createDataFrame([(1, "", dt.date(2024, 3, 4)), (2, "01", dt.date(2024, 3, 4))],
                                  "seq long, collector string, day date")
    assert rows(land_lines(lines, str(tmp_path / "lines")), "seq", "collector") == [(1, ""), (2, "01")]
    table = replace_table(spark.range(3), str(tmp_path / "table"))
    assert rows(replace_table(table.filter("id > 0"), str(tmp_path / "table")), "id") == [(1,), (2,)]
    log = AppendSink(str(tmp_path / "log"))
    batch = lambda k: spark.createDataFrame([(k, "h", ["x"], "t", T0, *NULLS)], WINDOW_RESULTS)
    log.append_batches(batch(1).union(batch(2)))
    log.append_batches(batch(2))
    assert rows(log.table(spark), "batch_id") == [(1,), (2,)]


def test_batches_appended_together_share_their_files(spark, tmp_path):
    log = AppendSink(str(tmp_path / "log"))
    one = spark.createDataFrame([(0, "h", ["x"], "t", T0, *NULLS)], WINDOW_RESULTS).coalesce(1)
    many = spark.range(0, 40, 1, 2).select(F.col("id").alias("batch_id")).crossJoin(one.drop("batch_id")).coalesce(1)
    log.append_batches(many)
    log(one, 7)  # a replay of a batch that the log holds
    log(one, 40)
    assert sorted(rows(log.table(spark), "batch_id")) == [(k,) for k in range(41)]
    assert len(list((tmp_path / "log").rglob("*.parquet"))) < 10
