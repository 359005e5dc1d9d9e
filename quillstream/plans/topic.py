"""Jobs over the topic: decoding, rejects, resends, key audits, lag and window statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstream.config import saved
from quillstream.functions.events import decode_events, rejected_events, undeclared_fields, valid_events
from quillstream.functions.timefmt import epoch_millis, floor_to, seconds_between, utc_hour, utc_text
from quillstream.operators.dedupe import resent_event_groups
from quillstream.operators.ordering import max_of_earlier
from quillstream.operators.windows import WINDOW, sessions, sliding_counts, window_groups
from quillstream.sources.tables import topic_records


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_events(topic_records(spark, tables_dir))


def decode_topic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic records as typed events with parsed UTC event times."""
    v = _valid(spark, tables_dir)
    return v.select("partition", "offset", "tweet_hash", "tweet", "event_time", "event_ts",
                    epoch_millis("event_ts").alias("event_ms"))


def quarantine_bad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejects table: records that cannot be decoded, with the first reason that applies and
    the raw bytes."""
    return saved(rejected_events(topic_records(spark, tables_dir)), "rejects")


def schema_drift_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of broker time, the fields and types in which JSON objects depart from the declared event."""
    objects = topic_records(spark, tables_dir).select(utc_hour("timestamp").alias("hour"), undeclared_fields().alias("found")) \
        .filter("found is not null")
    # Equal departures are counted as a whole first, so that fields are unfolded once for each kind of record.
    # They are written, since both the totals and the fields are taken from them.
    kinds = saved(objects.groupBy("hour", F.array_sort("found").alias("found")).agg(F.count("*").alias("n")), "departures")
    totals = kinds.groupBy("hour").agg(F.sum("n").alias("objects"))
    return kinds.select("hour", "n", F.inline("found")).groupBy("hour", "field", "type").agg(F.sum("n").alias("records")) \
        .join(totals, "hour")


def dedupe_resent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct decoded event, the earliest copy, with the number of copies."""
    return resent_event_groups(_valid(spark, tables_dir))


def normalize_topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid values rewritten as one canonical JSON object with six-digit UTC event times."""
    v = _valid(spark, tables_dir)
    event = F.struct("tweet_hash", "tweet", utc_text("event_ts").alias("event_time"))
    return v.select("partition", "offset", F.to_json(event, {"ignoreNullFields": "false"}).alias("value"))


def window_tweet_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (text key, 20-second window) group with its ordered texts and first time text."""
    return window_groups(_valid(spark, tables_dir))


def hash_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts published under several keys, with the key most of their records carry."""
    v = _valid(spark, tables_dir).filter(F.col("tweet").isNotNull())
    per_key = v.groupBy("tweet", "tweet_hash").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("tweet").agg(
        F.count(F.lit(1)).alias("hashes"), F.sum("n").alias("records"),
        F.min_by("tweet_hash", F.struct(-F.col("n"), F.col("tweet_hash"))).alias("top_hash"))


def hash_collision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys used for more than one distinct text (null counting as a value)."""
    per_text = _valid(spark, tables_dir).groupBy("tweet_hash", "tweet").agg(F.count(F.lit(1)).alias("n"))
    g = per_text.groupBy("tweet_hash").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("n").alias("records"), F.min("tweet").alias("sample_text"))
    return g.filter(F.col("texts") >= 2)


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: volume, decodable share, distinct keys and offset/time range."""
    d = decode_events(topic_records(spark, tables_dir))
    ok = F.col("reject_reason").isNull()
    g = d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(ok).alias("valid"),
        F.countDistinct(F.when(ok, F.col("tweet_hash"))).alias("hashes"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return g.select("partition", "records", "valid", (F.col("records") - F.col("valid")).alias("invalid"),
                    "hashes", "min_offset", "max_offset", "first_ts", "last_ts")


def late_row_audit(spark: SparkSession, tables_dir: str, delay_seconds: float = 0.0,
                   bucket_micros: int = 60_000_000) -> DataFrame:
    """Records a watermark of ``delay_seconds`` drops as late, in broker order.

    The watermark at a record is the latest event time of all records strictly before it
    (by broker timestamp, partition, offset) minus the delay. The running maximum is taken
    per broker-time bucket plus one pass over bucket maxima.
    """
    v = _valid(spark, tables_dir)
    with_wm = max_of_earlier(v, floor_to(F.col("timestamp"), bucket_micros),
                             ["timestamp", "partition", "offset"], "event_ts", "_max_before")
    delay_us = int(round(delay_seconds * 1_000_000))
    wm = F.timestamp_micros(F.unix_micros("_max_before") - F.lit(delay_us))
    window_end = F.window("event_ts", WINDOW).end
    late = with_wm.withColumn("watermark", wm).filter(window_end <= F.col("watermark"))
    lateness = ((F.unix_micros("watermark") - F.unix_micros("event_ts")) / 1000).cast("long")
    return late.select("partition", "offset", "tweet_hash", "event_time", "watermark", lateness.alias("lateness_ms"))


def collector_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and UTC hour of broker time: collector-to-broker lag in seconds."""
    v = _valid(spark, tables_dir).select("partition", utc_hour("timestamp").alias("hour"),
                                         seconds_between("timestamp", "event_ts").alias("lag"))
    return v.groupBy("partition", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.avg("lag").alias("mean_lag_s"),
        F.max("lag").alias("max_lag_s"), F.min("lag").alias("min_lag_s"))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per partition: approximate median, p90 and p99 of collector-to-broker lag (rank
    error about 1 / accuracy)."""
    v = _valid(spark, tables_dir).select("partition", seconds_between("timestamp", "event_ts").alias("lag"))
    q = v.groupBy("partition").agg(F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("partition", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def _window_counts(v: DataFrame) -> DataFrame:
    return v.groupBy("tweet_hash", F.window("event_ts", WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("n"))


def hot_key_report(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``min_share`` of valid records, with their window spread."""
    per_window = _window_counts(_valid(spark, tables_dir))
    # Written once, since both the total and the report read it.
    per_key = saved(per_window.groupBy("tweet_hash").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("windows"), F.max("n").alias("max_window")), "key-counts")
    total = per_key.agg(F.sum("records")).first()[0] or 0
    share = F.col("records") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return per_key.withColumn("share", share).filter(F.col("share") >= min_share) \
        .select("tweet_hash", "records", "share", "windows", "max_window")


def window_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many (key, 20-second window) groups hold each number of records."""
    per_window = _window_counts(_valid(spark, tables_dir))
    g = per_window.groupBy("n").agg(F.count(F.lit(1)).alias("windows"))
    return g.withColumn("records", F.col("n") * F.col("windows"))


def sliding_window_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per key in one-minute windows sliding every 20 seconds."""
    return sliding_counts(_valid(spark, tables_dir), "tweet_hash", "event_ts", "60 seconds", "20 seconds")


def session_bursts(spark: SparkSession, tables_dir: str, gap_seconds: float = 30.0) -> DataFrame:
    """Bursts of each key's records separated by gaps longer than ``gap_seconds``."""
    b = sessions(_valid(spark, tables_dir), "tweet_hash", "event_ts", gap_seconds,
                 order=("partition", "offset"), text="tweet")
    end = F.timestamp_micros(F.unix_micros("last_event") + F.lit(int(round(gap_seconds * 1_000_000))))
    return b.select("tweet_hash", "burst_start", end.alias("burst_end"), "records",
                    F.col("first_text").alias("first_tweet"))


def top_texts_per_window(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` busiest keys of every 20-second window (ties: smaller key)."""
    per_window = _window_counts(_valid(spark, tables_dir)).select(
        F.col("w.start").alias("window_start"), "tweet_hash", F.col("n").alias("records"))
    w = Window.partitionBy("window_start").orderBy(F.col("records").desc(), F.col("tweet_hash"))
    ranked = per_window.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("window_start", F.col("rank").cast("int"), "tweet_hash", "records")
