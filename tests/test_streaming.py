"""Stream scenarios over small, test-built topic files: window edges, restart, replay."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from quillstream.functions.events import valid_events
from quillstream.schemas import COUNTER_COLUMNS, STAT_SNAPSHOTS, TOPIC_RECORDS
from quillstream.sources.streams import line_files_stream, topic_files_stream
from quillstream.streaming import jobs
from quillstream.streaming.sinks import AppendSink, UpsertSink, read_log
from quillstream.streaming.window_log import closed_windows, compact, late_records, rejects_table, result_table

T0 = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)


def _record(offset, key, second, text=None):
    t = T0 + dt.timedelta(seconds=second)
    value = json.dumps({"tweet_hash": key, "tweet": text or f"text {key}",
                        "event_time": t.strftime("%Y-%m-%d %H:%M:%S.%f")}).encode()
    return (0, offset, t, "posts", None, bytearray(value))


def _write_files(spark, root, batches):
    off = 0
    for i, batch in enumerate(batches):
        rows = []
        for key, second in batch:
            rows.append(_record(off, key, second))
            off += 1
        spark.createDataFrame(rows, TOPIC_RECORDS).coalesce(1).write.parquet(os.path.join(root, f"part-{i:03d}"))


def _snapshots(spark, root):
    path = os.path.join(root, "snapshots")
    payload = json.dumps([{"Country,Other": "World", "TotalCases": "1,000", "NewCases": 5, "TotalDeaths": 2,
                           "NewDeaths": "+1", "TotalRecovered": 3.9, "NewRecovered": None,
                           "ActiveCases": " 7 ", "Serious,Critical": 1}])
    spark.createDataFrame([(1, T0, 200, payload)], STAT_SNAPSHOTS).write.parquet(path)
    return path


def _run(spark, topic_glob, snaps, result, ckpt):
    topic = topic_files_stream(spark, topic_glob, max_files_per_trigger=1)
    q = jobs.start_aggregate(spark, topic, snaps, result, ckpt)
    q.awaitTermination()
    return q


def _as_dict(df):
    return {r["hash"]: (tuple(r["content"]), r["timestamp"]) for r in df.collect()}


def test_window_edges_and_latest_window(spark):
    root = tempfile.mkdtemp(prefix="agg-", dir="/tmp")
    # made-up keys A and B at seconds 1, 5, 19.999999, 20, 25 and 45
    _write_files(spark, os.path.join(root, "topic"), [[("A", 1), ("B", 5), ("A", 19.999999)], [("A", 20), ("B", 25)], [("B", 45)]])
    snaps = _snapshots(spark, root)
    _run(spark, os.path.join(root, "topic", "part-*"), snaps, os.path.join(root, "result"), os.path.join(root, "ckpt"))
    got = result_table(spark, os.path.join(root, "result"))
    rows = {r["hash"]: r for r in got.collect()}
    assert set(rows) == {"A", "B"}
    assert list(rows["A"]["content"]) == ["text A"]
    assert rows["A"]["timestamp"] == "2024-03-04 00:00:20.000000"
    assert list(rows["B"]["content"]) == ["text B"]
    assert rows["B"]["total_cases_count"] is None and rows["B"]["total_deaths_count"] == 2
    assert rows["B"]["total_recovered_count"] == 3 and rows["B"]["active_cases_count"] == 7


def test_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    rows = spark.createDataFrame([("h", ["x"], "t", dt.datetime(2024, 3, 4))], "hash string, content array<string>, timestamp string, window_end timestamp")
    sink = AppendSink(root)
    sink(rows, 0)
    sink(rows, 0)
    assert read_log(spark, root).count() == 1


def test_collect_job_publishes_every_line(spark):
    root = tempfile.mkdtemp(prefix="collect-", dir="/tmp")
    # made-up lines with a retweet mark, a tag and a link
    lines = [(1, T0, "c-1", 'RT: hello #world http://a.example/x'), (2, T0 + dt.timedelta(seconds=1), "c-2", "plain")]
    spark.createDataFrame(lines, "seq long, ingest_ts timestamp, collector string, line string") \
        .write.parquet(os.path.join(root, "lines", "part-000"))
    src = line_files_stream(spark, os.path.join(root, "lines", "part-*"))
    q = jobs.start_collect(src, os.path.join(root, "topic"), os.path.join(root, "ckpt"))
    q.awaitTermination()
    topic = spark.read.schema(TOPIC_RECORDS).parquet(os.path.join(root, "topic"))
    ev = valid_events(topic).orderBy("offset").select("tweet", "event_time").collect()
    assert [r["tweet"] for r in ev] == ["hello world", "plain"]
    assert ev[0]["event_time"] == "2024-03-04 00:00:00.000000"
    # a rerun over the same input publishes nothing new
    q = jobs.start_collect(line_files_stream(spark, os.path.join(root, "lines", "part-*")),
                           os.path.join(root, "topic"), os.path.join(root, "ckpt"))
    q.awaitTermination()
    assert spark.read.schema(TOPIC_RECORDS).parquet(os.path.join(root, "topic")).count() == 2


def test_records_hours_late_join_their_window_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    topic, result, ckpt = (os.path.join(root, x) for x in ("topic", "result", "ckpt"))
    # made-up keys; "late" gets its second record after one that is two hours ahead
    _write_files(spark, topic, [[("late", 1), ("A", 2)], [("A", 7200)], [("late", 3)]])
    bad = [(0, 99, T0, "posts", None, bytearray(b"not json"))]
    spark.createDataFrame(bad, TOPIC_RECORDS).write.parquet(os.path.join(topic, "part-003"))
    snaps = _snapshots(spark, root)
    _run(spark, os.path.join(topic, "part-00[01]"), snaps, result, ckpt)
    compact(spark, result)
    _run(spark, os.path.join(topic, "part-*"), snaps, result, ckpt)
    want = {"late": (("text late", "text late"), "2024-03-04 00:00:01.000000"),
            "A": (("text A",), "2024-03-04 02:00:00.000000")}
    assert _as_dict(result_table(spark, result)) == want
    compact(spark, result)
    assert _as_dict(result_table(spark, result)) == want
    assert sum(r["late"] for r in late_records(spark, result).collect()) == 1
    assert sum(r["late"] for r in late_records(spark, result, "3 hours").collect()) == 0
    assert [r["reason"] for r in rejects_table(spark, result).collect()] == ["bad_json"]


def test_silent_partition_holds_no_window_open(spark):
    root = tempfile.mkdtemp(prefix="idle-", dir="/tmp")
    topic = os.path.join(root, "topic")
    # partition 1 brings one record and then falls silent
    rows = [(1, *_record(0, "quiet", 1)[1:])] + [_record(k, f"k{k}", 30 * k) for k in range(1, 5)]
    spark.createDataFrame(rows, TOPIC_RECORDS).write.parquet(topic)
    _run(spark, topic, _snapshots(spark, root), os.path.join(root, "result"), os.path.join(root, "ckpt"))
    closed = closed_windows(spark, os.path.join(root, "result")).collect()
    assert {r["hash"] for r in closed} == {"quiet", "k1", "k2", "k3"}


def test_line_delivered_again_after_any_delay_is_published_once(spark):
    root = tempfile.mkdtemp(prefix="once-", dir="/tmp")
    lines, topic, ckpt = (os.path.join(root, x) for x in ("lines", "topic", "ckpt"))
    schema = "seq long, ingest_ts timestamp, collector string, line string"
    days = [[(1, T0, "b", "one"), (1, T0, "a", "one again"), (2, T0, "a", "two")],
            [(1, T0 + dt.timedelta(days=9), "a", "one"), (3, T0, "a", "three")]]
    for k, day in enumerate(days):
        spark.createDataFrame(day, schema).write.parquet(os.path.join(lines, f"part-{k}"))
        jobs.start_collect_once(line_files_stream(spark, os.path.join(lines, "part-*")), topic, ckpt).awaitTermination()
    got = valid_events(read_log(spark, topic, TOPIC_RECORDS)).select("offset", "tweet").collect()
    assert sorted(map(tuple, got)) == [(1, "one again"), (2, "two"), (3, "three")]


def test_text_lines_are_collected_as_they_stand(spark, tmp_path):
    from quillstream.plans.streams import collect_text
    from quillstream.sources.streams import line_text_stream

    (tmp_path / "text").mkdir()
    # made-up lines: a blank one, a repeat and a lone carriage return
    (tmp_path / "text" / "a.txt").write_bytes("héllo #x\n\nsame\nsame\na\rb\n".encode())
    got = collect_text(spark, str(tmp_path / "text"), str(tmp_path / "run")).collect()
    assert sorted(r["tweet"] for r in got) == sorted(["héllo x", "", "same", "same", "a\rb"])
    assert all(json.loads(bytes(r["value"]))["event_time"] == r["event_time"] for r in got)
    (tmp_path / "text" / "b.txt").write_text("later\n")
    assert collect_text(spark, str(tmp_path / "text"), str(tmp_path / "run")).count() == 6
    assert jobs.topic_rows(line_text_stream(spark, str(tmp_path / "text"))).columns == TOPIC_RECORDS.names


def test_composite_key_keeps_each_window(spark, tmp_path):
    at = dt.datetime(2024, 3, 4)
    schema = "hash string, content array<string>, timestamp string, window_end timestamp, " + ", ".join(
        f"{c} long" for c in COUNTER_COLUMNS)
    batch = lambda end, text: spark.createDataFrame([("h", [text], "t", end, *[None] * 8)], schema)
    by_window, by_hash = UpsertSink(str(tmp_path / "w"), ["hash", "window_end"]), UpsertSink(str(tmp_path / "h"))
    for sink in (by_window, by_hash):
        sink(batch(at, "old"), 0)
        sink.compact(spark)
        sink(batch(at + dt.timedelta(minutes=1), "new"), 1)
        sink(batch(at, "corrected"), 2)
        sink.compact(spark)
    assert sorted(r["content"][0] for r in by_window.table(spark).collect()) == ["corrected", "new"]
    assert [r["content"][0] for r in by_hash.table(spark).collect()] == ["new"]
