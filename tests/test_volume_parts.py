"""Volumes of any period against a plain count. All messages are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quillstream.config import work_dir
from quillstream.functions.text import clean_text
from quillstream.plans.lines import volume_over_any_period
from quillstream.sources.tables import raw_lines
from quillstream.streaming.volume_parts import TOP, VolumeParts, hour_of, parts_of

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def test_parts_make_up_each_period_and_stay_few(spark):
    pick = random.Random(2)
    periods = [(a, a + pick.choice([0, 1, 2, pick.randint(3, 99), pick.randint(100, 40_000)])) for a in pick.sample(range(-500, 500_000), 200)]
    rows = spark.createDataFrame(periods, "a long, b long").select("a", "b", parts_of(F.col("a"), F.col("b")).alias("parts")).collect()
    for r in rows:
        at = r["a"]
        for first, end in sorted((p["number"] << p["level"], (p["number"] + 1) << p["level"]) for p in r["parts"]):
            assert first == at
            at = end
        assert at == r["b"] and len(r["parts"]) <= 2 * TOP + (r["b"] - r["a"]) // (1 << TOP)


def test_volumes_equal_a_plain_count_over_batches(spark):
    pick = random.Random(4)
    parts, seen = VolumeParts(work_dir(spark, "test")), []
    for batch in range(3):
        rows = [(T0 + dt.timedelta(seconds=pick.randint(0, 400 * 3600)), f"t{pick.randint(0, 300)}") for _ in range(900)]
        messages = spark.createDataFrame([*rows, (None, "x")], "ingest_ts timestamp, text string")
        parts.add(messages, batch)
        parts.add(messages, batch)  # a batch applied again changes nothing
        seen += rows
        if batch == 1:
            parts.compact(spark)
    start = int(T0.timestamp()) // 3600
    periods = [(start + a, start + a + n) for a, n in ((0, 401), (-50, 60), (3, 1), (17, 200), (390, 5000), (900, 10), (5, 0))]
    got = {(r["first_hour"], r["end_hour"]): r for r in parts.volumes(
        spark.createDataFrame(periods, "first_hour long, end_hour long")).collect()}
    assert len(got) == len(periods)
    for period, r in got.items():
        inside = [text for at, text in seen if period[0] <= at.timestamp() // 3600 < period[1]]
        assert r["lines"] == len(inside) and abs(r["distinct_texts"] - len(set(inside))) <= 0.05 * len(set(inside))


def test_periods_that_end_with_each_hour(spark, small_dir):
    got = volume_over_any_period(spark, small_dir).withColumn("end", hour_of("period_end")).collect()
    lines = raw_lines(spark, small_dir).select(hour_of("ingest_ts").alias("hour"), clean_text("line").alias("text")).filter("text != ''").collect()
    hours = range(min(r["hour"] for r in lines), max(r["hour"] for r in lines) + 1)
    assert len(got) == 3 * len(hours)
    for r in got:
        end = r["end"]
        inside = [x["text"] for x in lines if end - r["hours"] <= x["hour"] < end]
        assert end - 1 in hours and r["lines"] == len(inside)
        assert abs(r["distinct_texts"] - len(set(inside))) <= 0.05 * len(set(inside))
