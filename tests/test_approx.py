"""Approximate jobs held to their stated error bounds against exact counts."""

from pyspark.sql import functions as F

from quillstream.functions.events import valid_events
from quillstream.functions.text import clean_text, hashtags
from quillstream.functions.timefmt import seconds_between, utc_hour
from quillstream.operators.dedupe import first_delivery
from quillstream.plans import hooks, lines, topic
from quillstream.sources.tables import raw_lines, topic_records


def test_distinct_texts_within_bound(spark, mid_dir):
    est = lines.approx_distinct_texts_hourly(spark, mid_dir)
    exact = (raw_lines(spark, mid_dir).select(utc_hour("ingest_ts").alias("hour"), clean_text("line").alias("t"))
             .filter(F.col("t") != "").groupBy("hour").agg(F.countDistinct("t").alias("exact")))
    for r in est.join(exact, "hour", "full").collect():
        if r["exact"] < 100:
            assert r["distinct_texts"] == r["exact"]
        else:
            assert abs(r["distinct_texts"] - r["exact"]) <= 0.05 * r["exact"]


def test_top_hashtags_within_bound(spark, mid_dir):
    first = first_delivery(raw_lines(spark, mid_dir))
    n = first.count()
    exact = dict(first.select(F.explode(F.array_distinct(hashtags("line"))).alias("tag"))
                 .groupBy("tag").count().collect())
    est = {r["tag"]: r["lines"] for r in lines.approx_top_hashtags(spark, mid_dir).collect()}
    assert len(est) == min(20, len(exact))
    for tag, c in est.items():
        assert abs(c - exact[tag]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    for tag, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert tag in est


def test_lag_quantiles_rank_error(spark, mid_dir):
    v = valid_events(topic_records(spark, mid_dir)).select(
        "partition", seconds_between("timestamp", "event_ts").alias("lag"))
    by_part = {}
    for r in v.collect():
        by_part.setdefault(r["partition"], []).append(r["lag"])
    for r in topic.approx_lag_quantiles(spark, mid_dir).collect():
        lags = sorted(by_part[r["partition"]])
        n = len(lags)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = sum(1 for x in lags if x < r[col])
            hi = sum(1 for x in lags if x <= r[col])
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_hot_keys_stream_thresholds(spark, mid_dir):
    v = valid_events(topic_records(spark, mid_dir))
    n = v.count()
    exact = dict(v.groupBy("tweet_hash").count().collect())
    est = {r["tweet_hash"]: r["records"] for r in hooks.approx_hot_keys_stream(spark, mid_dir).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in est
        if c < 0.005 * n:
            assert key not in est
    for key, c in est.items():
        assert abs(c - exact[key]) <= 0.001 * n
