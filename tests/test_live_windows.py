"""Windows emitted on closing, ranges of source positions, and both stages at once. All events and
lines are made up for the tests."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from quillstream.config import work_dir
from quillstream.plans.streams import aggregate_topic
from quillstream.plans.topic import late_row_audit, window_tweet_groups
from quillstream.schemas import TOPIC_RECORDS
from quillstream.sources.streams import land_in_order, line_files_stream, topic_files_stream
from quillstream.sources.tables import table_path, topic_records
from quillstream.streaming import positions
from quillstream.streaming.jobs import start_collect_once
from quillstream.streaming.live_windows import dropped_records, emitted_windows, start_windows
from tests.compare import normalise

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def land(spark, folder, events):
    """One more file of events, given as (key, seconds)."""
    rows = []
    for k, (key, second) in enumerate(events):
        at = T0 + dt.timedelta(seconds=second)
        value = json.dumps({"tweet_hash": key, "tweet": f"text {key}", "event_time": at.strftime("%Y-%m-%d %H:%M:%S.%f")})
        rows.append((0, k, at, "posts", None, bytearray(value.encode())))
    spark.createDataFrame(rows, TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def test_a_window_is_emitted_once_when_the_watermark_reaches_its_end(spark):
    root = work_dir(spark, "test")
    topic, log = f"{root}/topic", f"{root}/log"

    def emitted():
        start_windows(topic_files_stream(spark, topic, 1), log, f"{root}/checkpoint", "10 seconds").awaitTermination()
        return sorted((r["tweet_hash"], (r["window_start"].replace(tzinfo=dt.timezone.utc) - T0).seconds, len(r["content"]))
                      for r in emitted_windows(spark, log).collect())

    land(spark, topic, [("a", 1), ("a", 19.9), ("b", 20), ("c", 29.999)])
    assert emitted() == []  # one millisecond before the limit
    land(spark, topic, [("a", 5), ("d", 30)])
    assert emitted() == [("a", 0, 3)]  # the job was stopped in between, and the window was still open
    land(spark, topic, [("a", 7), ("b", 21), ("e", 49)])
    assert emitted() == [("a", 0, 3)]  # a late record neither emits the window again nor changes it
    land(spark, topic, [("f", 70)])
    assert emitted() == [("a", 0, 3), ("b", 20, 2), ("c", 20, 1), ("d", 20, 1), ("e", 40, 1)]
    late = dropped_records(spark.read.schema(TOPIC_RECORDS).parquet(topic), emitted_windows(spark, log), "10 seconds").collect()
    assert [(r["tweet_hash"], r["dropped"]) for r in late] == [("a", 1)]


def test_live_windows_equal_the_batch_form_but_for_late_records(spark, small_dir):
    root = work_dir(spark, "test")
    records = topic_records(spark, small_dir)
    topic = topic_files_stream(spark, land_in_order(records, f"{root}/topic", 3), 1)
    start_windows(topic, f"{root}/log", f"{root}/checkpoint").awaitTermination()
    live = emitted_windows(spark, f"{root}/log")
    whole = {(r["tweet_hash"], r["window_start"]): r for r in window_tweet_groups(spark, small_dir).collect()}
    got = {(r["tweet_hash"], r["window_start"]): r for r in live.collect()}
    assert got and live.count() == len(got) and set(got) <= set(whole)
    dropped = {(r["tweet_hash"], r["window_start"]): r["dropped"] for r in dropped_records(records, live).collect()}
    late = late_row_audit(spark, small_dir).groupBy("tweet_hash").count().collect()
    assert all(n <= {r["tweet_hash"]: r["count"] for r in late}[key] for (key, _), n in dropped.items())
    assert {k for k, r in got.items() if len(r["content"]) != len(whole[k]["content"])} <= set(dropped)


def test_positions_are_kept_as_ranges(spark, monkeypatch):
    monkeypatch.setattr(positions, "SPAN", 50)
    pick = random.Random(3)
    index, seen = positions.PositionIndex(work_dir(spark, "test")), {}
    for batch in range(4):
        seqs = [pick.choice([pick.randint(0, 400), pick.randint(100, 180), 10**12 + pick.randint(0, 60)]) for _ in range(150)]
        rows = [(s, T0 + dt.timedelta(seconds=pick.randint(0, 999)), "x") for s in seqs] + [(None, T0, "x")]
        lines = spark.createDataFrame(rows, "seq long, ingest_ts timestamp, span string")
        new = {r["seq"] for r in index.unseen(lines, batch).collect()}
        assert new == {s for s in seqs if s not in seen} | {None}
        index.add(lines, batch)
        index.add(lines, batch)  # a batch applied again changes nothing
        for s, at, _ in rows[:-1]:
            low, high = seen.get(s, (at, at))
            seen[s] = min(low, at), max(high, at)
        if batch == 2:
            index.compact(spark)
    runs = []
    for s in sorted(seen):
        if runs and runs[-1][1] == s - 1:
            runs[-1] = [runs[-1][0], s, min(runs[-1][2], seen[s][0]), max(runs[-1][3], seen[s][1])]
        else:
            runs.append([s, s, *seen[s]])
    found = positions.whole_runs(index.ranges(spark)).orderBy("first_seq").collect()
    assert normalise(found) == normalise(runs)
    assert positions.whole_runs(positions.position_ranges(lines.limit(0))).count() == 0


def test_publishing_once_survives_a_stop_before_its_ranges_were_kept(spark):
    root = work_dir(spark, "test")
    rows = [(k, T0, "c", f"line {k}") for k in range(20)]
    spark.createDataFrame(rows, "seq long, ingest_ts timestamp, collector string, line string").write.parquet(f"{root}/lines")
    from quillstream.streaming.jobs import PublishOnce

    lines = spark.read.parquet(f"{root}/lines")
    publish = PublishOnce(f"{root}/topic")
    add, publish.published.add = publish.published.add, lambda *_: None
    publish(lines.filter("seq < 12"), 0)  # stopped after the events were written
    publish.published.add = add
    publish(lines.filter("seq < 12"), 0)
    publish(lines, 1)
    assert sorted(r["offset"] for r in spark.read.parquet(f"{root}/topic/log").collect()) == list(range(20))
    start_collect_once(line_files_stream(spark, f"{root}/lines"), f"{root}/other", f"{root}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{root}/other/log").count() == 20


def test_late_records_are_reported_and_still_counted(spark, small_dir):
    root = work_dir(spark, "test")
    land(spark, f"{root}/topic", [("a", 1), ("b", 100)])
    land(spark, f"{root}/topic", [("a", 2), ("b", 101)])
    for delay, late in (("0 seconds", 1), ("90 seconds", 0)):
        results, report = aggregate_topic(spark, topic_files_stream(spark, f"{root}/topic", 1),
                                          table_path(small_dir, "stat_snapshots"), f"{root}/{late}", delay)
        assert report.agg(F.sum("late")).first()[0] == late
        assert {r["hash"]: len(r["content"]) for r in results.collect()} == {"a": 2, "b": 2}
