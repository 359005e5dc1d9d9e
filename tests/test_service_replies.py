"""Replies of a service for each key, and results found by their text. The services here are
functions in the process, made up for the tests."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstream.config import work_dir
from quillstream.schemas import COUNTER_COLUMNS, RESULT
from quillstream.streaming.service_replies import ServiceError, attach_replies
from quillstream.streaming.text_index import TextIndex

REPLY = T.StructType([T.StructField("size", T.LongType()), T.StructField("word", T.StringType())])


def logging_service(folder, broken=False):
    """Writes a file for each call. Key 2 answers the second time, 3 never, 4 raises, 5 replies nonsense."""
    def open_service():
        if broken:
            raise OSError("unreachable")

        def answer(key, call):
            with open(os.path.join(folder, f"{key}-{call}"), "x"):
                pass
            if key == 2 and call == 1:
                raise ServiceError("busy")
            if key == 4:
                raise ValueError("odd")
            return None if key == 3 else {"size": "many" if key == 5 else key * 10, "word": "w", "other": 1}
        return answer
    return open_service


def test_each_key_is_asked_once_and_failures_are_told(spark, tmp_path):
    root = work_dir(spark, "test")
    rows = spark.createDataFrame([(k, "row") for k in [1, 1, 1, 2, 2, 3, 4, 5, None]], "key int, word string")

    def run(name, keep=3600.0, broken=False):
        folder = tmp_path / name
        folder.mkdir()
        got = attach_replies(rows, "key", logging_service(str(folder), broken), REPLY, root, attempts=2, keep_seconds=keep)
        assert got.columns == ["key", "calls", "size", "word", "error"]
        return sorted(map(tuple, got.collect()), key=str), sorted(os.listdir(folder))

    rows_got, calls = run("first")
    errors = {r[0]: r[4] for r in rows_got}
    assert [r[:4] for r in rows_got] == [(1, 1, 10, "w")] * 3 + [(2, 2, 20, "w")] * 2 + [
        (3, 2, None, None), (4, 2, None, None), (5, 2, None, None), (None, 0, None, None)]
    assert errors.pop(5) and errors == {1: None, 2: None, 3: "no_answer", 4: "ValueError: odd", None: "no_key"}
    assert calls == ["1-1", "2-1", "2-2", "3-1", "3-2", "4-1", "4-2", "5-1", "5-2"]
    again, calls = run("second")  # only failures are asked again
    assert again == rows_got and calls == ["3-1", "3-2", "4-1", "4-2", "5-1", "5-2"]
    assert run("third", keep=0.0)[1][:3] == ["1-1", "2-1", "2-2"]
    down, calls = run("fourth", keep=0.0, broken=True)
    assert calls == [] and {r[4] for r in down} == {"OSError: unreachable", "no_key"}


def test_results_are_found_by_text(spark):
    def row(key, content):
        return (key, content, "2024-03-04 00:00:00", *range(len(COUNTER_COLUMNS)))

    rows = [row("a", ["x", "x", "y"]), row("b", ["x", None]), row("c", []), row("d", None), row("e", ["X "])]
    index = TextIndex(work_dir(spark, "test"))
    asked = spark.createDataFrame([("x",), ("x",), ("y",), ("X",), (None,)], "text string")
    assert {r["copies"] for r in index.lookup(asked).collect()} == {0}  # nothing is filed yet
    index.replace(spark.createDataFrame(rows, RESULT))
    got = {(r["text"], r["hash"], r["copies"], r[COUNTER_COLUMNS[1]]) for r in index.lookup(asked).collect()}
    assert got == {("x", "a", 2, 1), ("x", "b", 1, 1), ("y", "a", 1, 1), ("X", None, 0, None)}
    assert index.lookup(asked.limit(0)).count() == 0


def test_a_lookup_reads_a_small_share(spark):
    counters = [F.lit(1).cast("long").alias(c) for c in COUNTER_COLUMNS]
    stored = spark.range(200_000).select(F.col("id").cast("string").alias("hash"), F.array(F.concat(F.lit("text "), "id")).alias("content"),
                                         F.lit("t").alias("timestamp"), *counters)
    index = TextIndex(work_dir(spark, "test"))
    index.replace(stored)
    asked = spark.createDataFrame([("text 5",), ("text 77",)], "text string").withColumn("text_key", F.xxhash64("text"))
    near = index.near(spark, asked)
    plan = near._jdf.queryExecution().executedPlan()
    assert near.count() == 2 and "GreaterThanOrEqual(text_key" in plan.toString()
    plan.execute().count()
    scans = [plan]
    while not scans[-1].metrics().contains("numFiles"):
        scans.append(scans[-1].children().head())
    assert 2 <= scans[-1].metrics().apply("numOutputRows").value() <= 80_000
