"""Jobs over the small tables against plain loops over the same rows."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pytest

from quillstream.functions.events import valid_events
from quillstream.functions.text import clean_text
from quillstream.plans import lines, snapshots, topic
from quillstream.schemas import COUNTER_FIELDS
from quillstream.sources.tables import raw_lines, stat_snapshots, topic_records


@pytest.fixture(scope="module")
def fetches(spark, small_dir):
    """Every fetch in order, with its JSON records, or None."""
    rows = []
    for r in sorted(stat_snapshots(spark, small_dir).collect(), key=lambda r: (r["fetched_at"], r["fetch_id"])):
        try:
            records = json.loads(r["payload"] or "", parse_float=Decimal) if r["http_status"] == 200 else None
        except ValueError:
            records = None
        rows.append((r, records if isinstance(records, list) else None))
    return rows


def number(value):
    if isinstance(value, str) and not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", value):
        return None
    try:
        return None if value is None else int(Decimal(value))
    except InvalidOperation:
        return None


def counters(record):
    return tuple(number(record.get(name)) for name, _ in COUNTER_FIELDS)


def test_snapshot_jobs(spark, small_dir, fetches):
    valid = [(r, records[0]) for r, records in fetches if records]
    assert len(valid) > 100
    assert {tuple(r) for r in snapshots.snapshot_history(spark, small_dir).collect()} == {
        (r["fetch_id"], r["fetched_at"], x.get("Country,Other"), *counters(x)) for r, x in valid}
    assert {tuple(r) for r in snapshots.snapshot_region_counters(spark, small_dir).collect()} == {
        (r["fetch_id"], r["fetched_at"], k, x.get("Country,Other"), *counters(x))
        for r, records in fetches for k, x in enumerate(records or [], 1) if isinstance(x, dict)}

    def moved(new, old):
        return tuple(None if a is None or b is None else a - b for a, b in ((counters(new)[k], counters(old)[k]) for k in (0, 1, 2, 6)))

    assert {tuple(r) for r in snapshots.snapshot_counter_deltas(spark, small_dir).collect()} == {
        (b["fetch_id"], a["fetch_id"], (b["fetched_at"] - a["fetched_at"]).total_seconds(), *moved(y, x))
        for (a, x), (b, y) in zip(valid, valid[1:])}
    quality = {name: Counter("missing" if name not in x else "invalid" if number(x[name]) is None else "parsed" for _, x in valid)
               for name, _ in COUNTER_FIELDS}
    assert {tuple(r) for r in snapshots.snapshot_quality_report(spark, small_dir).collect()} == {
        (name, n["parsed"], n["invalid"], n["missing"]) for name, n in quality.items()}


def test_repeated_fetches(spark, small_dir, fetches):
    want = []
    for r, _ in fetches:
        if r["http_status"] == 200 and r["payload"] is not None:
            if want and want[-1][2] == r["payload"]:
                want[-1][3] += 1
            else:
                want.append([r["fetch_id"], r["fetched_at"], r["payload"], 0])
    assert sum(r[3] for r in want) > 0
    assert sorted(map(list, snapshots.dedupe_snapshot_fetches(spark, small_dir).collect())) == sorted(want)


@pytest.fixture(scope="module")
def received(spark, small_dir):
    """Each line's earliest delivery, in the order of the source."""
    first = {}
    for r in raw_lines(spark, small_dir).withColumn("text", clean_text("line")).collect():
        rank = (r["ingest_ts"], r["collector"], r["line"].encode())
        if r["seq"] not in first or rank < first[r["seq"]][0]:
            first[r["seq"]] = rank, r
    return [first[seq][1] for seq in sorted(first)]


def test_words(spark, small_dir, received):
    times, holders = Counter(), Counter()
    for r in received:
        found = r["text"].lower().split()
        times.update(found)
        holders.update(set(found))
    assert {tuple(r) for r in lines.word_counts(spark, small_dir).collect()} == {(w, n, holders[w]) for w, n in times.items()}


def test_clock_skew(spark, small_dir, received):
    steps, counts, latest = defaultdict(list), Counter(), dt.datetime.min
    for r in received:
        counts[r["collector"]] += 1
        if r["ingest_ts"] < latest:
            steps[r["collector"]].append((latest - r["ingest_ts"]).total_seconds())
        latest = max(latest, r["ingest_ts"])
    got = {r["collector"]: r for r in lines.collector_clock_skew(spark, small_dir, seq_bucket=300).collect()}
    assert set(got) == set(counts) and steps
    for name, r in got.items():
        back = steps[name]
        assert (r["lines"], r["backsteps"], r["max_backstep_s"]) == (counts[name], len(back), pytest.approx(max(back, default=0)))
        assert r["mean_backstep_s"] == (pytest.approx(sum(back) / len(back)) if back else None)


def test_hot_keys(spark, small_dir):
    windows = defaultdict(Counter)
    for r in valid_events(topic_records(spark, small_dir)).selectExpr("tweet_hash", "unix_micros(event_ts) div 20000000 w").collect():
        windows[r["tweet_hash"]][r["w"]] += 1
    total = sum(sum(n.values()) for n in windows.values())
    want = {(key, sum(n.values()), len(n), max(n.values())) for key, n in windows.items() if sum(n.values()) >= 0.01 * total}
    got = topic.hot_key_report(spark, small_dir).collect()
    assert want and {(r["tweet_hash"], r["records"], r["windows"], r["max_window"]) for r in got} == want
    assert all(r["share"] == pytest.approx(r["records"] / total) for r in got)
