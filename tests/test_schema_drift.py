"""Fields beyond the declared event, against Python's own JSON reader. Records here are made up for the tests."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quillstream.functions.events import undeclared_fields
from quillstream.plans.topic import schema_drift_hourly
from quillstream.sources.tables import topic_records

DECLARED = ("tweet_hash", "tweet", "event_time")


def departures(value):
    """(field, type) pairs, or None if ``value`` is no JSON object."""
    try:
        found = json.loads(bytes(value).decode())
    except (TypeError, ValueError):
        return None
    if not isinstance(found, dict):
        return None
    names = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object", type(None): "null"}
    kinds = {(k, names[type(v)]) for k, v in found.items()}
    return {x for x in kinds if x[0] not in DECLARED or x[1] != "string"} | {(k, "missing") for k in DECLARED if k not in found}


def test_types_and_missing_fields(spark):
    values = [b'{"tweet_hash": "1", "tweet": "x", "event_time": "t"}', b'{"tweet_hash": 1, "Tweet": null, "more": [1], "event_time": {"a": 1}}',
              b'{"a": true, "b": 1.5, "c": 1e400, "d": "x", "e": {}, "f": 12345678901234567890123}', b"{}", b"[]", b"1", b"null", b"", b"{bad",
              b'{"a": 1} x', b'{"a": 1}, {"b": 2}', b' {"tweet":\n"x"} ', b'{"a": "\xff"}', None]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, value binary")
    got = {r["k"]: r["found"] for r in rows.select("k", undeclared_fields().alias("found")).collect()}
    for k, value in enumerate(values):
        assert (None if got[k] is None else {tuple(x) for x in got[k]}) == departures(value), value


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_equals_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want, objects = Counter(), Counter()
    for row in topic_records(spark, tables).select(F.date_trunc("hour", "timestamp").alias("hour"), "value").collect():
        found = departures(row["value"])
        if found is not None:
            objects[row["hour"]] += 1
            want.update((row["hour"], *x) for x in found)
    got = {(r["hour"], r["field"], r["type"]): (r["records"], r["objects"]) for r in schema_drift_hourly(spark, tables).collect()}
    assert got and got == {k: (n, objects[k[0]]) for k, n in want.items()}
