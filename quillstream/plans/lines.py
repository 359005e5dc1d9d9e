"""Jobs over the received lines: deduplication, volumes, text statistics and tags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstream.config import work_dir
from quillstream.functions.text import (
    clean_text, code_points, content_hash, hashtags, is_retweet, link_hosts, words,
)
from quillstream.functions.timefmt import seconds_between, utc_date, utc_hour
from quillstream.operators.dedupe import first_delivery
from quillstream.operators.ordering import max_of_earlier
from quillstream.operators.windows import sliding_counts
from quillstream.sources.tables import raw_lines
from quillstream.streaming.volume_parts import VolumeParts


def _lines(spark: SparkSession, tables_dir: str, ties=("collector", "line")) -> DataFrame:
    return first_delivery(raw_lines(spark, tables_dir), ties)


def dedupe_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per source position: its earliest delivery (ties: collector, then line)."""
    return _lines(spark, tables_dir).select("seq", "ingest_ts", "collector", "line")


def empty_clean_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that clean to an empty message but are still published as events."""
    first = _lines(spark, tables_dir, ties=("line", "collector"))
    return first.filter(clean_text("line") == "").select(
        "seq", "ingest_ts", "collector", "line", code_points("line").cast("int").alias("chars"))


def collector_clock_skew(spark: SparkSession, tables_dir: str, seq_bucket: int = 100_000) -> DataFrame:
    """Per collector: lines stamped earlier than the latest stamp of any earlier line.

    The running maximum over ``seq`` order is computed per block of ``seq_bucket`` positions
    plus one small pass over per-block maxima, never on a single task.
    """
    first = _lines(spark, tables_dir, ties=("collector", "line"))
    with_max = max_of_earlier(first, (F.col("seq") / F.lit(seq_bucket)).cast("long"), ["seq"], "ingest_ts", "_latest")
    step = F.when(F.col("ingest_ts") < F.col("_latest"), seconds_between("_latest", "ingest_ts"))
    marked = with_max.withColumn("_step", step)
    return marked.groupBy("collector").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_step").alias("backsteps"),
        F.coalesce(F.max("_step"), F.lit(0.0)).alias("max_backstep_s"),
        F.avg("_step").alias("mean_backstep_s"),
    )


def text_length_stats_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: lengths (code points) of received lines and of their cleaned text."""
    first = _lines(spark, tables_dir)
    staged = first.select(utc_hour("ingest_ts").alias("hour"), code_points("line").alias("raw"),
                          code_points(clean_text("line")).alias("clean"))
    return staged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("raw").alias("mean_raw_chars"), F.max("raw").cast("int").alias("max_raw_chars"),
        F.avg("clean").alias("mean_clean_chars"), F.max("clean").cast("int").alias("max_clean_chars"),
    )


def stable_sample_messages(spark: SparkSession, tables_dir: str, rate_per_10000: int = 100) -> DataFrame:
    """A repeatable sample that keeps every copy of a sampled message together: a row is kept
    when the first 8 hex digits of its text key, modulo 10000, are below the rate."""
    lines = raw_lines(spark, tables_dir)
    text = clean_text("line")
    bucket = F.pmod(F.conv(F.substring(content_hash(text), 1, 8), 16, 10).cast("long"), F.lit(10_000))
    return lines.filter(bucket < rate_per_10000).select("seq", "ingest_ts", "collector", "line", text.alias("text"))


def collector_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each collector receives per UTC hour, with repeated deliveries shown apart."""
    lines = raw_lines(spark, tables_dir)
    g = lines.groupBy("collector", utc_hour("ingest_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("seq").alias("lines"))
    return g.withColumn("repeats", F.col("rows") - F.col("lines"))


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, hour, tag) once per tag and line."""
    first = _lines(spark, tables_dir)
    return first.select("seq", "ingest_ts", utc_hour("ingest_ts").alias("hour"),
                        F.explode(F.array_distinct(hashtags("line"))).alias("tag"))


def hashtag_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines carrying each (lower-cased) hashtag in every UTC hour."""
    return _tagged(spark, tables_dir).groupBy("hour", "tag").agg(F.count(F.lit(1)).alias("lines"))


def _counted(lines: DataFrame, items: Column, name: str, times: str) -> DataFrame:
    """How often each item occurs in ``lines``, and in how many of them. ``items`` is a line's array.

    Equal items of a line are put side by side and the first is marked, so that a task keeps one
    row for each item and not for each item of each line.
    """
    in_order = lines.select(F.sort_array(items).alias("items"))
    marked = F.transform("items", lambda x, k: F.struct(x.alias(name), ((k == 0) | (F.get("items", k - 1) != x)).alias("first")))
    return in_order.select(F.inline(marked)).groupBy(name).agg(
        F.count(F.lit(1)).alias(times), F.count_if("first").alias("lines"))


def url_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts of the links the cleaning step removes: occurrences and lines holding them."""
    return _counted(_lines(spark, tables_dir), link_hosts("line"), "host", "links")


def retweet_share_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: lines, retweets and their share."""
    first = _lines(spark, tables_dir)
    g = first.groupBy(utc_hour("ingest_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_retweet("line")).alias("retweets"))
    return g.withColumn("share", F.col("retweets") / F.col("lines"))


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = _lines(spark, tables_dir)
    return first.withColumn("text", clean_text("line")).filter(F.col("text") != "")


def top_messages_hourly(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most repeated cleaned messages in each UTC hour (ties: smaller text)."""
    counts = _texts(spark, tables_dir).groupBy(utc_hour("ingest_ts").alias("hour"), "text").agg(
        F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("hour").orderBy(F.col("lines").desc(), F.col("text"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("hour", F.col("rank").cast("int"), "text", "lines")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased words of cleaned messages: occurrences and lines containing them."""
    return _counted(_lines(spark, tables_dir), words(clean_text("line")), "word", "occurrences")


def message_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cleaned message: first and last sighting, distinct lines and collectors."""
    lines = raw_lines(spark, tables_dir).withColumn("text", clean_text("line")).filter(F.col("text") != "")
    return lines.groupBy("text").agg(
        F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen"),
        F.countDistinct("seq").alias("lines"), F.countDistinct("collector").alias("collectors"))


def trending_messages(spark: SparkSession, tables_dir: str, min_lines: int = 20, factor: float = 3.0,
                      hours: int = 24) -> DataFrame:
    """Messages whose hourly volume reaches ``factor`` times their mean over the preceding
    ``hours`` hours (silent hours count as zero) and at least ``min_lines``."""
    counts = _texts(spark, tables_dir).groupBy("text", utc_hour("ingest_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"))
    epoch = F.unix_seconds("hour")
    w = Window.partitionBy("text").orderBy(epoch).rangeBetween(-hours * 3600, -1)
    with_base = counts.withColumn("baseline", F.coalesce(F.sum("lines").over(w), F.lit(0)) / F.lit(float(hours)))
    return with_base.filter((F.col("lines") >= min_lines) & (F.col("lines") >= factor * F.col("baseline"))) \
        .select("text", "hour", "lines", "baseline")


def hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of distinct tags used in the same line, with the lines holding both."""
    first = _lines(spark, tables_dir)
    tags = first.select("seq", F.array_sort(F.array_distinct(hashtags("line"))).alias("tags")) \
        .filter(F.size("tags") >= 2)
    a = tags.select("seq", "tags", F.posexplode("tags").alias("i", "tag_a"))
    b = a.select("seq", "tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"))
    return b.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("lines"))


def daily_message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: rows, lines, repeats, retweets, distinct messages, lines cleaning to nothing."""
    lines = raw_lines(spark, tables_dir)
    cols = lines.columns
    per_seq = lines.groupBy("seq").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct("ingest_ts", "collector", "line")).alias("r"),
        F.count(F.lit(1)).alias("deliveries"))
    staged = per_seq.select(utc_date("r.ingest_ts").alias("day"), "deliveries",
                            is_retweet(F.col("r.line")).alias("rt"), clean_text(F.col("r.line")).alias("text"))
    g = staged.groupBy("day").agg(
        F.sum("deliveries").alias("rows"), F.count(F.lit(1)).alias("lines"),
        F.count_if("rt").alias("retweets"),
        F.countDistinct(F.when(F.col("text") != "", F.col("text"))).alias("distinct_texts"),
        F.count_if(F.col("text") == "").alias("empty_after_clean"))
    return g.select("day", "rows", "lines", (F.col("rows") - F.col("lines")).alias("repeats"),
                    "retweets", "distinct_texts", "empty_after_clean")


def approx_distinct_texts_hourly(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """Per UTC hour, an HLL estimate of distinct cleaned messages (mergeable sketches, so
    hours can also be rolled up from stored partials)."""
    lines = raw_lines(spark, tables_dir).select(utc_hour("ingest_ts").alias("hour"), clean_text("line").alias("text"))
    g = lines.filter(F.col("text") != "").groupBy("hour").agg(F.hll_sketch_agg("text", lg_k).alias("sk"))
    return g.select("hour", F.hll_sketch_estimate("sk").cast("long").alias("distinct_texts"))


def volume_over_any_period(spark: SparkSession, tables_dir: str, lengths: Sequence[int] = (1, 24, 168)) -> DataFrame:
    """Messages and different texts of the periods of ``lengths`` hours that end with each hour, from
    the first with messages to the last. They come from stored parts, not from the lines."""
    stored = VolumeParts(work_dir(spark, "volume-parts"))
    stored.add(raw_lines(spark, tables_dir).select("ingest_ts", clean_text("line").alias("text")).filter("text != ''"), 0)
    span = stored.parts(spark).filter("level = 0").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    hours = span.filter("first is not null").select(F.explode(F.sequence(F.col("first") + 1, F.col("last") + 1)).alias("end_hour"))
    periods = hours.select("end_hour", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("hours"))
    volumes = stored.volumes(periods.select((F.col("end_hour") - F.col("hours")).alias("first_hour"), "end_hour"))
    return volumes.select(F.timestamp_seconds(F.col("end_hour") * 3600).alias("period_end"),
                          (F.col("end_hour") - F.col("first_hour")).cast("int").alias("hours"), "lines", "distinct_texts")


def approx_top_hashtags(spark: SparkSession, tables_dir: str, top: int = 20, counters: int = 50_000) -> DataFrame:
    """The ``top`` most used tags, estimated by a mergeable sketch of ``counters`` entries: estimates
    are off by at most 3.5 / ``counters`` of all tag uses."""
    best = _tagged(spark, tables_dir).agg(F.expr(f"approx_top_k(tag, {top}, {counters})").alias("best"))
    return best.select(F.inline("best").alias("tag", "lines"))


def sliding_hashtag_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag volume in ten-minute windows sliding every minute, with growth against the
    window starting ten minutes earlier."""
    tagged = _tagged(spark, tables_dir)
    counts = sliding_counts(tagged, "tag", "ingest_ts", "10 minutes", "1 minute").select(
        "tag", "window_start", F.col("records").alias("lines"))
    prior = counts.select("tag", (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_start"),
                          F.col("lines").alias("_prior"))
    joined = counts.join(prior, ["tag", "window_start"], "left")
    return joined.select("tag", "window_start", "lines",
                         (F.col("lines") - F.coalesce("_prior", F.lit(0))).alias("growth"))
