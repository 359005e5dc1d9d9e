"""Jobs over the landed statistics-service responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstream.functions.counters import counter_value, field, value_kind
from quillstream.functions.timefmt import seconds_between, utc_date
from quillstream.operators.dedupe import drop_repeated_fetches
from quillstream.operators.snapshots import current_snapshot, parsed_payload, region_records, valid_snapshots, validity_ranges
from quillstream.schemas import COUNTER_FIELDS
from quillstream.sources.tables import stat_snapshots


def snapshot_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record: first element of the latest valid fetch (no row if none)."""
    return current_snapshot(stat_snapshots(spark, tables_dir))


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid response flattened to one typed row of the eight counters."""
    return valid_snapshots(stat_snapshots(spark, tables_dir))


def snapshot_validity_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """[valid_from, valid_until) during which each valid snapshot is the current one."""
    return validity_ranges(stat_snapshots(spark, tables_dir)).select("fetch_id", "valid_from", "valid_until")


def snapshot_region_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region record of every successful response as typed counter rows."""
    return region_records(stat_snapshots(spark, tables_dir))


def snapshot_counter_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement of the cumulative counters between consecutive valid snapshots."""
    v = valid_snapshots(stat_snapshots(spark, tables_dir))
    # Snapshots arrive every few minutes, so this ordered pass stays small.
    w = Window.orderBy("fetched_at", "fetch_id")
    cols = {"total_cases_count": "d_total_cases", "total_deaths_count": "d_total_deaths",
            "total_recovered_count": "d_total_recovered", "active_cases_count": "d_active_cases"}
    prev = v.select("fetch_id", "fetched_at", *cols.keys(),
                    F.lag("fetch_id").over(w).alias("prev_fetch_id"), F.lag("fetched_at").over(w).alias("_prev_at"),
                    *[F.lag(c).over(w).alias(f"_p_{c}") for c in cols])
    return prev.filter(F.col("prev_fetch_id").isNotNull()).select(
        "fetch_id", "prev_fetch_id", seconds_between("fetched_at", "_prev_at").alias("seconds"),
        *[(F.col(c) - F.col(f"_p_{c}")).alias(d) for c, d in cols.items()])


def snapshot_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counter field: how often the first record's value parses, is unusable or is missing."""
    p = parsed_payload(stat_snapshots(spark, tables_dir)).filter(F.size("records") > 0)
    first = F.col("records")[0]
    kinds = p.select(F.explode(F.array(*[
        F.struct(F.lit(src).alias("field"), value_kind(field(first, src)).alias("kind"),
                 counter_value(field(first, src)).isNotNull().alias("ok"))
        for src, _ in COUNTER_FIELDS])).alias("k")).select("k.*")
    g = kinds.groupBy("field").agg(
        F.count_if("ok").alias("parsed"),
        F.count_if(~F.col("ok") & (F.col("kind") != "missing")).alias("invalid"),
        F.count_if(F.col("kind") == "missing").alias("missing"))
    return g


def dedupe_snapshot_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_repeated_fetches(stat_snapshots(spark, tables_dir))


def daily_new_cases(snapshots: DataFrame) -> DataFrame:
    """Per UTC day: new cases, the last valid snapshot's total minus the previous day's."""
    v = valid_snapshots(snapshots).filter(F.col("total_cases_count").isNotNull())
    last = v.groupBy(utc_date("fetched_at").alias("day")).agg(
        F.max_by("total_cases_count", F.struct("fetched_at", "fetch_id")).alias("total"))
    w = Window.orderBy("day")
    return last.select("day", "total", (F.col("total") - F.lag("total").over(w)).alias("new_cases")) \
        .filter(F.col("new_cases").isNotNull())


def counter_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day new cases from a least-squares trend over the daily series.

    One row: the day forecast, the forecast, the fitted slope, and the days used.
    """
    daily = daily_new_cases(stat_snapshots(spark, tables_dir))
    x = F.unix_date("day").cast("double")
    fit = daily.agg(
        F.regr_slope(F.col("new_cases").cast("double"), x).alias("slope"),
        F.regr_intercept(F.col("new_cases").cast("double"), x).alias("intercept"),
        F.avg("new_cases").alias("mean"),
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"))
    next_day = F.date_add("last_day", 1)
    trend = F.col("intercept") + F.col("slope") * F.unix_date(next_day).cast("double")
    return fit.select(
        next_day.alias("day"),
        F.round(F.coalesce(trend, F.col("mean"))).cast("long").alias("forecast_new_cases"),
        "slope", "days")


