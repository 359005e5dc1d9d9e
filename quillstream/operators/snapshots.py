"""Statistics snapshots: parse landed responses, pick the current one, attach counters.

A snapshot is valid when the fetch returned 200 and its payload is a non-empty JSON
array; its counters come from the first element. Enrichment has no join key: a row
takes the current snapshot (``attach_current``) or the one current when its window
closed (``attach_as_of``).
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from quillstream.functions.counters import counters_of, region_of
from quillstream.functions.timefmt import floor_to, MICROS_PER_HOUR
from quillstream.schemas import COUNTER_COLUMNS


def parsed_payload(snapshots: DataFrame) -> DataFrame:
    """Adds ``records`` (ARRAY<VARIANT>, null unless status 200 and a JSON array)."""
    v = F.try_parse_json("payload")
    arr = F.try_variant_get(v, "$", "array<variant>")
    return snapshots.withColumn("records", F.when(F.col("http_status") == 200, arr))


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per valid snapshot: ``fetch_id, fetched_at, region`` and the eight counters."""
    p = parsed_payload(snapshots).filter(F.size("records") > 0)
    first = F.col("records")[0]
    return p.select("fetch_id", "fetched_at", region_of(first).alias("region"), *counters_of(first))


def region_records(snapshots: DataFrame) -> DataFrame:
    """Every object element of every successful response, with its 1-based position."""
    p = parsed_payload(snapshots).filter(F.col("records").isNotNull())
    e = p.select("fetch_id", "fetched_at", F.posexplode("records").alias("pos", "rec"))
    e = e.filter(F.schema_of_variant("rec").startswith("OBJECT"))
    return e.select("fetch_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
                    region_of(F.col("rec")).alias("region"), *counters_of(F.col("rec")))


def current_snapshot(snapshots: DataFrame) -> DataFrame:
    """At most one row: the valid snapshot with the latest fetched_at (ties: highest fetch_id)."""
    v = valid_snapshots(snapshots)
    return v.orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc()).limit(1)


def current_snapshot_row(snapshots: DataFrame) -> Row | None:
    """The current snapshot as one driver-side row (bounded: exactly one row or none)."""
    rows = current_snapshot(snapshots).take(1)
    return rows[0] if rows else None


def attach_counters(df: DataFrame, snapshot: Row | None) -> DataFrame:
    """Replace the eight counters of every row with the snapshot's (null without one).

    The snapshot is a single row, so it is inlined as literals: no join, no shuffle.
    """
    values = {c: F.lit(snapshot[c] if snapshot is not None else None).cast("bigint") for c in COUNTER_COLUMNS}
    return df.withColumns(values)


def attach_current(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Attach the currently valid snapshot's counters, read afresh from ``snapshots``."""
    return attach_counters(df, current_snapshot_row(snapshots))


def validity_ranges(snapshots: DataFrame) -> DataFrame:
    """``fetch_id, valid_from, valid_until`` plus counters: each valid snapshot is current on
    [valid_from, valid_until); the last range is open (null until)."""
    v = valid_snapshots(snapshots)
    # Snapshots arrive every few minutes, so this single ordered pass stays small.
    w = Window.orderBy("fetched_at", "fetch_id")
    return v.withColumns({"valid_from": F.col("fetched_at"), "valid_until": F.lead("fetched_at").over(w)})


def attach_as_of(df: DataFrame, snapshots: DataFrame, at: str = "window_end",
                 bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Attach to each row the valid snapshot current at its ``at`` instant: the latest
    fetched_at at or before it (ties: highest fetch_id). Adds ``fetch_id`` and the counters,
    null when no snapshot precedes the row. Rows are never dropped.

    The range join becomes an equi-join: every closed validity range is listed under
    each hour it overlaps, rows look up their own hour, then the range test picks the one
    match. The open last range is a single row and is inlined as literals.
    """
    ranges = validity_ranges(snapshots)
    last = ranges.orderBy(F.col("valid_from").desc(), F.col("fetch_id").desc()).take(1)
    closed = ranges.filter(F.col("valid_until").isNotNull() & (F.col("valid_until") > F.col("valid_from")))
    from_us = F.unix_micros(floor_to(F.col("valid_from"), bucket_micros))
    until_us = F.unix_micros(F.col("valid_until")) - 1
    by_bucket = closed.select(
        F.explode(F.sequence(from_us, until_us - F.pmod(until_us, F.lit(bucket_micros)), F.lit(bucket_micros))).alias("_bucket"),
        F.col("fetch_id").alias("_fid"), F.col("valid_from").alias("_from"), F.col("valid_until").alias("_until"),
        *[F.col(c).alias(f"_{c}") for c in COUNTER_COLUMNS],
    )
    keyed = df.withColumn("_bucket", F.unix_micros(floor_to(F.col(at), bucket_micros)))
    cond = ((keyed["_bucket"] == by_bucket["_bucket"]) & (F.col(at) >= F.col("_from")) & (F.col(at) < F.col("_until")))
    joined = keyed.join(by_bucket, cond, "left").drop(by_bucket["_bucket"]).drop(keyed["_bucket"])
    in_last = F.lit(False)
    last_vals = {c: F.lit(None).cast("bigint") for c in ["fetch_id", *COUNTER_COLUMNS]}
    if last:
        lr = last[0]
        in_last = F.col(at) >= F.lit(lr["valid_from"])
        last_vals = {"fetch_id": F.lit(lr["fetch_id"]).cast("bigint"),
                     **{c: F.lit(lr[c]).cast("bigint") for c in COUNTER_COLUMNS}}
    out = joined.withColumns({
        "fetch_id": F.when(in_last, last_vals["fetch_id"]).otherwise(F.col("_fid")),
        **{c: F.when(in_last, last_vals[c]).otherwise(F.col(f"_{c}")) for c in COUNTER_COLUMNS},
    })
    return out.drop("_fid", "_from", "_until", *[f"_{c}" for c in COUNTER_COLUMNS])
