"""How jobs deal out their rows: nothing that grows with the input ends in few tasks or is read twice."""

import re

from quillstream.operators import graph
from quillstream.plans import lines, topic


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pagerank_takes_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "saved", lambda df, name, save=graph.saved: written.append(name) or save(df, name))
    # A path of nodes, on which plain steps take over 100 rounds.
    nodes = spark.range(12).selectExpr("string(id) node")
    edges = spark.range(11).selectExpr("string(id) a", "string(id + 1) b", "double(1 + id % 3) w")
    scores = [r["score"] for r in graph.pagerank(nodes, edges).collect()]
    assert len(scores) == 12 and abs(sum(scores) - 1) < 1e-9 and written.count("ranks") < 60


def test_topic_is_read_once_for_departures(spark, small_dir):
    assert not any("topic_records" in path for path in topic.schema_drift_hourly(spark, small_dir).inputFiles())


def test_words_are_not_kept_for_each_line(spark, small_dir):
    for name, counted in (("word", lines.word_counts), ("host", lines.url_domain_counts)):
        keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan(counted(spark, small_dir)))
        assert any(k.startswith(name) for k in keys) and not any(name in k and "seq" in k for k in keys)
