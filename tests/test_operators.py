"""Operators against brute-force versions on small made-up inputs."""

import collections
import itertools

import numpy as np
from pyspark.sql import functions as F

from quillstream.operators.graph import pagerank
from quillstream.operators.similarity import connected_components, shingles, similar_groups, similar_pairs
from quillstream.operators.windows import latest_per_key, merge_partials
from quillstream.streaming.hot_keys import HotKeySummary, heavy_keys

TEXTS = [
    "a b c d e f g h i j", "a b c d e f g h i j k", "a b c d e f g h i x",
    "p q r s", "p q r s t", "one", "one two", "x y z w v u t s r q",
]


def _jaccard(x, y):
    def sh(t):
        w = t.split()
        return {" ".join(w)} if len(w) < 3 else {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    a, b = sh(x), sh(y)
    return len(a & b) / len(a | b)


def test_similar_pairs_equal_brute_force(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    got = {(r["text_a"], r["text_b"]): r["similarity"] for r in similar_pairs(df, "text", 0.5).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(TEXTS), 2):
        s = _jaccard(a, b)
        if s >= 0.5:
            want[(a, b)] = s
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_connected_components_chain(spark):
    v = spark.createDataFrame([(x,) for x in "abcdefg"], "v string")
    e = spark.createDataFrame([("d", "e"), ("c", "d"), ("a", "b"), ("f", "g"), ("e", "f")], "a string, b string")
    got = {r["v"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "c", "f": "c", "g": "c"}


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "iso1", "iso2"]
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("a", "c", 1.0), ("c", "d", 3.0)]
    n = len(nodes)
    idx = {x: i for i, x in enumerate(nodes)}
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[a], idx[b]] += w
        m[idx[b], idx[a]] += w
    r = np.full(n, 1 / n)
    for _ in range(1000):
        out = m.sum(axis=1)
        nxt = np.full(n, 0.15 / n)
        for i in range(n):
            if out[i] == 0:
                nxt += 0.85 * r[i] / n
            else:
                nxt += 0.85 * r[i] * m[i] / out[i]
        if np.abs(nxt - r).sum() < 1e-13:
            r = nxt
            break
        r = nxt
    got = pagerank(spark.createDataFrame([(x,) for x in nodes], "node string"),
                   spark.createDataFrame(edges, "a string, b string, w double")).collect()
    got = {x["node"]: x["score"] for x in got}
    assert abs(sum(got.values()) - 1) < 1e-9
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-8


def test_hot_key_sketch_bounds_over_batches(spark, tmp_path):
    rng = np.random.default_rng(3)
    items = [f"k{int(x)}" for x in rng.zipf(1.3, 20_000) if x < 5000]
    summary = HotKeySummary(str(tmp_path), items=50)
    for batch in range(4):
        part = spark.createDataFrame([(x,) for x in items[batch::4]], "tweet_hash string").repartition(4)
        summary(part, batch)
        summary(part, batch)  # replayed
    true = collections.Counter(items)
    assert summary.latest(spark).first()["n"] == len(items)
    est = {r["tweet_hash"]: r["records"] for r in heavy_keys(summary.latest(spark), 0.08).collect()}
    bound = 3.5 * len(items) / 50
    assert all(abs(est[key] - true[key]) <= bound for key in est)
    assert {key for key, c in true.items() if c >= 0.08 * len(items) + bound} <= set(est)


def test_latest_per_key_and_merge_partials(spark):
    rows = spark.createDataFrame([
        (1, "h", ["a"], "t1", 20), (2, "h", ["a", "a"], "t2", 20), (2, "h", ["a", "a"], "t2", 20), (1, "g", ["b"], "t3", 40),
    ], "batch_id long, hash string, content array<string>, timestamp string, window_end long")
    latest = {r["hash"]: r["batch_id"] for r in latest_per_key(rows, ["hash"], ["window_end", "batch_id"]).collect()}
    assert latest == {"h": 2, "g": 1}
    merged = {r["hash"]: (r["content"], r["timestamp"], r["parts"], r["batches"]) for r in merge_partials(rows).collect()}
    assert merged["h"] == (["a", "a", "a"], "t1", 2, 2)


def test_shingles_short_texts(spark):
    r = spark.createDataFrame([("one two",), ("a b c d",)], "t string").select(shingles(F.col("t")).alias("s")).collect()
    assert r[0]["s"] == ["one two"] and sorted(r[1]["s"]) == ["a b c", "b c d"]


def test_shingles_split_a_text_once(spark):
    plan = spark.createDataFrame([("a b c d",)], "text string").select(shingles(F.col("text")).alias("s"))
    assert plan._jdf.queryExecution().analyzed().toString().count("split(") == 1


def test_similar_groups_follow_chains(spark):
    words = [f"w{k}" for k in range(14)]
    chain = [" ".join(words[k:k + 11]) for k in range(4)]  # neighbours share 8 of 10 shingles
    rows = similar_groups(spark.createDataFrame([(t,) for t in [*chain, "alone"]], "text string"), "text", 0.8).collect()
    assert {(r["text"], r["cluster"], r["size"]) for r in rows} == {(t, min(chain), 4) for t in chain} | {("alone", "alone", 1)}
