"""Borders at which rounding, caps or lenient parsing would change a result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstream.functions.counters import counter_value, field
from quillstream.functions.events import decode_events
from quillstream.operators.components import connected_components
from quillstream.operators.service import translate_records
from quillstream.operators.similarity import similar_pairs
from quillstream.operators.windows import latest_per_key, latest_text_window, window_groups
from quillstream.streaming.sinks import register_result_table


def test_recreating_over_a_managed_table_keeps_its_rows(spark, tmp_path):
    spark.sql("CREATE TABLE managed_results (hash STRING) USING parquet")
    spark.sql("INSERT INTO managed_results VALUES ('a')")
    with pytest.raises(ValueError):
        register_result_table(spark, "managed_results", str(tmp_path), recreate=True)
    assert spark.table("managed_results").count() == 1
    spark.sql("DROP TABLE managed_results")


def test_pair_at_exactly_the_threshold_is_found(spark):
    # 11 shared shingles of 20: similarity 0.55.
    shared = " ".join(f"w{k}" for k in range(13))
    a, b = shared + " a1 a2 a3 a4", shared + " b1 b2 b3 b4 b5"
    rows = similar_pairs(spark.createDataFrame([(a,), (b,)], "text string"), "text", 11 / 20).collect()
    assert [r["similarity"] for r in rows] == [0.55]


def test_values_that_are_not_one_json_object(spark):
    good = '{"tweet_hash": "1", "tweet": "x", "event_time": "2024-03-04 00:00:01"}'
    values = [good, good.replace('"', "'"), good + " and more", good + "," + good, "null", "", "{bad", f" {good}\n"]
    rows = decode_events(spark.createDataFrame([(k, bytearray(v.encode())) for k, v in enumerate(values)],
                                               "k int, value binary")).orderBy("k").collect()
    assert [r["reject_reason"] for r in rows] == [None, *["bad_json"] * 6, None]


def test_counters_are_cut_toward_zero(spark):
    texts = ["12.99999999999", '"12.99999999999"', '"-0.9"', "-12.9", '"+.5"', "7010000.0", "7.01e6", '"1,234"',
             "9007199254740993"]
    df = spark.createDataFrame([(k, '{"c": %s}' % x) for k, x in enumerate(texts)], "k int, j string")
    got = df.select("k", counter_value(field(F.parse_json("j"), "c")).alias("v")).orderBy("k").collect()
    assert [r["v"] for r in got] == [12, 12, 0, -12, 0, 7010000, 7010000, None, 9007199254740993]


def test_user_functions_get_exact_integers(spark):
    schema = T.StructType([T.StructField("text", T.StringType())])
    df = spark.createDataFrame([(9007199254740993,), (None,)], "n long")
    got = translate_records(df, lambda r: {"text": repr(r["n"])}, schema).collect()
    assert sorted(r["text"] for r in got) == ["9007199254740993", "None"]


def test_counted_windows_equal_collected_ones(spark):
    at = dt.datetime(2024, 3, 4)
    events = spark.createDataFrame(
        [(k, text, text, f"t{k}", at + dt.timedelta(seconds=s)) for k, (text, s) in enumerate(
            [("a", 0), ("a", 21), ("a", 39), ("a", 21), ("b", 5), ("", 50), ("", 59)])],
        "seq long, tweet_hash string, tweet string, event_time string, event_ts timestamp")
    whole = latest_per_key(window_groups(events, order=("seq",)), ["tweet_hash"], ["window_start"])
    assert sorted(latest_text_window(events, order=("seq",)).collect()) == sorted(whole.collect())


def test_components_of_a_chain_a_star_and_repeats(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(1, k) for k in range(2, 9)] + [(2, 1), (5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 9)} | {k: 10 for k in range(10, 41)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
