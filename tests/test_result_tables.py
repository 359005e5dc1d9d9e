"""The bucketed result table and its earlier states. All rows are made up for the tests."""

import datetime as dt
import random

from quillstream.config import work_dir
from quillstream.schemas import COUNTER_COLUMNS, WINDOW_RESULTS
from quillstream.streaming.bucket_table import BucketTable
from quillstream.streaming.hot_keys import HotKeySummary, heavy_keys
from quillstream.streaming.sinks import land_lines
from quillstream.streaming.window_log import closed_windows

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def window(batch, key, end, *content):
    return (batch, key, list(content), "t", T0 + dt.timedelta(seconds=end), *[None] * len(COUNTER_COLUMNS))


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark):
    table = BucketTable(work_dir(spark, "test"), buckets=16)
    assert table.table(spark).count() == 0
    table(spark.createDataFrame([window(0, f"k{k}", 20, "old") for k in range(200)], WINDOW_RESULTS), 0)
    before = table.folders(spark)
    assert len(before) == 16
    batch = spark.createDataFrame(
        [window(1, "k7", 40, "new"), window(1, "k7", 60, "newer"), window(1, "k8", 0, "late"), window(1, None, 20, "no key")], WINDOW_RESULTS)
    for _ in range(2):  # the second time is a replay
        table(batch, 1)
        after = table.folders(spark)
        assert 1 <= sum(after[k] != before[k] for k in after) <= 3
        rows = {r["hash"]: r["content"] for r in table.table(spark).collect()}
        assert len(rows) == 201 and rows["k7"] == ["newer"] and rows["k8"] == ["old"] and rows[None] == ["no key"]
    table(batch.limit(0), 2)
    assert table.folders(spark) == after


def test_a_stream_keeps_the_bucketed_table(spark):
    root = work_dir(spark, "test")
    pick = random.Random(1)
    rows = [window(b, f"k{pick.randint(0, 9)}", 20 * pick.randint(0, 9), f"x{b}") for b in range(30)]
    for k in range(3):
        spark.createDataFrame(rows[10 * k:10 * k + 10], WINDOW_RESULTS).coalesce(1).write.mode("append").parquet(f"{root}/in")
    table = BucketTable(f"{root}/table", buckets=4)
    stream = spark.readStream.schema(WINDOW_RESULTS).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    stream.writeStream.foreachBatch(table).option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    want = {}
    for row in rows:
        want[row[1]] = max(want.get(row[1], row), row, key=lambda r: (r[4], r[0]))
    assert {r["hash"]: r["content"] for r in table.table(spark).collect()} == {k: r[2] for k, r in want.items()}


def test_a_second_landing_on_a_day_keeps_the_first(spark):
    path = work_dir(spark, "test")
    kind = "seq long, ingest_ts timestamp, collector string, line string, day date"

    def lines(*seqs):
        return spark.createDataFrame([(k, T0, "c", "x", T0.date()) for k in seqs], kind)

    land_lines(lines(1, 2), path, 0)
    land_lines(lines(3), path, 1)
    assert {r["seq"] for r in land_lines(lines(3, 4), path, 1).collect()} == {1, 2, 3, 4}


def test_jobs_without_any_batch_have_empty_results(spark):
    assert closed_windows(spark, work_dir(spark, "test")).count() == 0
    assert heavy_keys(HotKeySummary(work_dir(spark, "test"), 1000).latest(spark)).count() == 0
