"""Column functions: cleaning cases, event codec round trips, counters and UTC times."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quillstream.functions.counters import counter_value
from quillstream.functions.events import build_event, decode_events, encode_event
from quillstream.functions.text import clean_text, content_hash, hashtags, link_hosts, words
from quillstream.functions.timefmt import epoch_millis, parse_utc_time, utc_text

CLEANING = [
    ["RT: hello #world", "hello world"],
    ["a # b", "a  b"],
    ["ART: x", "ART: x"],
    ["rt: x", "rt: x"],
    ["x RT: y", "x  y"],
    ["RT:RT: y", "y"],
    ["R#T: x", "RT: x"],
    ["ht#tp://a.b c", "c"],
    ["ht\"tp://a.b", "http://a.b"],
    ["see \"http://a.b\" now", "see  now"],
    ["httpd rocks", "rocks"],
    ["http is ok", "http is ok"],
    ["HTTP://A.B", "HTTP://A.B"],
    ["awww nice day", "a day"],
    ["www.a.b/c", ""],
    ["a\nb", "ab"],
    ["http://a.b\nnext", "next"],
    ["#", ""],
    ["it's \u201cok\u201d", "it's \u201cok\u201d"],
    ["http://a.b\u00a0keep", "keep"],
    ["\t x\u3000", "x"],
    ["www\rx y", "y"],
    ["e\u0301RT: x", "e\u0301 x"],
    ["\u00e9RT: x", "\u00e9RT: x"],
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame(CLEANING, "line string, want string")
    got = df.select("line", "want", clean_text("line").alias("got")).collect()
    bad = [(r["line"], r["want"], r["got"]) for r in got if r["got"] != r["want"]]
    assert bad == []


def test_hash_is_sha256_of_cleaned_text(spark):
    import hashlib
    row = spark.createDataFrame([("RT: Ünïcode #tag",)], "line string").select(
        clean_text("line").alias("t"), content_hash(clean_text("line")).alias("h")).first()
    assert row["h"] == hashlib.sha256(row["t"].encode("utf-8")).hexdigest()


def test_event_round_trip_and_six_digit_times(spark):
    ts = [dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc),
          dt.datetime(2024, 1, 1, 0, 0, 1, 500000, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(i, "RT: Mixed  Case #x", t) for i, t in enumerate(ts)], "seq long, line string, ts timestamp")
    ev = df.select("seq", build_event(F.col("line"), F.col("ts")).alias("e")).select("seq", "e.*")
    enc = ev.select("seq", "tweet_hash", "tweet", "event_time",
                    encode_event(F.struct("tweet_hash", "tweet", "event_time")).alias("value"))
    dec = decode_events(enc).orderBy("seq").collect()
    assert [r["event_time"] for r in dec] == ["2024-01-01 00:00:01.000000", "2024-01-01 00:00:01.500000"]
    assert all(r["reject_reason"] is None for r in dec)
    assert dec[0]["tweet"] == "Mixed  Case x"


# made-up topic payloads, some deliberately corrupted
BAD = [
    (None, "null_value"),
    (b"\xff\xfe{}", "not_utf8"),
    (b"", "bad_json"),
    (b"{bad", "bad_json"),
    (b'{"tweet_hash":"1","tweet":"a"', "bad_json"),
    (b'[{"tweet_hash":"1"}]', "bad_json"),
    (b'{"tweet":"a","event_time":"2024-01-01 00:00:01"}', "missing_hash"),
    (b'{"tweet_hash":null,"event_time":"2024-01-01 00:00:01"}', "missing_hash"),
    (b'{"tweet_hash":"1","tweet":"a"}', "bad_time"),
    (b'{"tweet_hash":"1","event_time":"junk"}', "bad_time"),
    (b'{"tweet_hash":"1","event_time":"2024-01-01T00:00:01.5Z"}', "bad_time"),
    (b'{"tweet_hash":"1","event_time":"2024-01-01 00:00:01.1234567"}', "bad_time"),
    (b'{"tweet_hash":"1","event_time":12}', "bad_time"),
    (b'{"tweet_hash":12,"tweet":null,"z":1,"event_time":"2024-01-01 00:00:01.5"}', None),
    (b' {\n "event_time" : "2024-01-01 00:00:01", "tweet_hash": "-5" } ', None),
]


def test_decode_reasons(spark):
    df = spark.createDataFrame([(i, bytearray(v) if v is not None else None) for i, (v, _) in enumerate(BAD)],
                               "i int, value binary")
    got = {r["i"]: r for r in decode_events(df).collect()}
    assert [got[i]["reject_reason"] for i in range(len(BAD))] == [r for _, r in BAD]
    numeric = got[len(BAD) - 2]
    assert numeric["tweet_hash"] == "12" and numeric["tweet"] is None
    assert numeric["event_ts"] == dt.datetime(2024, 1, 1, 0, 0, 1, 500000)


def test_times_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 07:30:00.25",), ("2024-11-03 06:30:00",)], "s string")
        r = df.select(utc_text(parse_utc_time("s")).alias("t"), epoch_millis(parse_utc_time("s")).alias("ms")).collect()
        assert [x["t"] for x in r] == ["2024-03-10 07:30:00.250000", "2024-11-03 06:30:00.000000"]
        assert r[0]["ms"] == 1710055800250
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("raw,want", [
    ('12.9', 12), ('-12.9', -12), ('" +12 "', 12), ('"12.9"', 12), ('7010000.0', 7010000),
    ('"704,001,875"', None), ('"N/A"', None), ('""', None), ('null', None), ('true', None), ('"1e3"', None),
])
def test_counter_values(spark, raw, want):
    df = spark.createDataFrame([(f'{{"v": {raw}}}',)], "p string")
    v = F.try_variant_get(F.try_parse_json("p"), "$.v", "variant")
    assert df.select(counter_value(v).alias("c")).first()["c"] == want


def test_tags_hosts_and_words(spark):
    # made-up line with mixed-case tags, links and odd spacing
    line = "#Rain and #rain_2 ## #\u00dcn\u00ef http://A.Example:80/x www.B.test/y?q httpd  Word\u3000WORD"
    r = spark.createDataFrame([(line,)], "line string").select(
        hashtags("line").alias("t"), link_hosts("line").alias("h"), words("line").alias("w")).first()
    assert r["t"] == ["rain", "rain_2", "\u00fcn\u00ef"]
    assert r["h"] == ["a.example", "www.b.test"]
    assert r["w"][-2:] == ["word", "word"]
