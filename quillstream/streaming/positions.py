"""Which source positions a job has seen, kept as ranges.

A source numbers its lines, so those received are a few long runs of numbers, however many lines
there are. Ranges are cut at every ``SPAN`` positions. A position's span then leads to the ranges
that may hold it by an ordinary equality join, and a new batch needs none of the old lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quillstream.streaming.sinks import compacted_log, finished_batches, write_batch, write_version

#: Positions in a span.
SPAN = 1 << 20
RANGES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("span", T.LongType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("first_ingest_ts", T.TimestampType()),
    T.StructField("last_ingest_ts", T.TimestampType()),
])


def _united(ranges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Ranges that overlap or touch, made one; ``within`` names columns that they share."""
    before = Window.partitionBy(*within).orderBy("first_seq", "last_seq")
    reach = F.max("last_seq").over(before.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("_new", F.when(F.col("first_seq") <= reach + 1, 0).otherwise(1))
    return marked.withColumn("_run", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*within, "_run").agg(
            F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
            F.min("first_ingest_ts").alias("first_ingest_ts"), F.max("last_ingest_ts").alias("last_ingest_ts")).drop("_run")


def position_ranges(lines: DataFrame) -> DataFrame:
    """The positions of ``lines`` (``seq, ingest_ts``) as ranges, cut at every span. Lines without a
    position are left out; repeated deliveries only widen a range's times."""
    # One row for each position first, so that one delivered very often is no more work than others.
    each = lines.filter("seq is not null").groupBy("seq").agg(
        F.min("ingest_ts").alias("first_ingest_ts"), F.max("ingest_ts").alias("last_ingest_ts"))
    single = each.select(F.floor(F.col("seq") / SPAN).alias("span"), F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"),
                         "first_ingest_ts", "last_ingest_ts")
    return _united(single, ["span"])


def whole_runs(ranges: DataFrame) -> DataFrame:
    """Maximal runs of positions: ``first_seq, last_seq, first_ingest_ts, last_ingest_ts``. The gaps
    between them are the positions to request again."""
    in_span = _united(ranges, ["span"])
    # Only ranges at the border of a span can go on beyond it: two of a span at most meet here.
    at_border = (F.col("first_seq") == F.col("span") * SPAN) | (F.col("last_seq") == F.col("span") * SPAN + SPAN - 1)
    columns = ["first_seq", "last_seq", "first_ingest_ts", "last_ingest_ts"]
    return _united(in_span.filter(at_border), []).select(*columns).unionByName(in_span.filter(~at_border).select(*columns))


class PositionIndex:
    """The ranges of all batches so far, in a log under ``root``. A batch that is added again replaces
    itself. ``compact`` from time to time unites them, so that reading stays short."""

    def __init__(self, root: str):
        self.root = root

    def add(self, lines: DataFrame, batch_id: int) -> None:
        write_batch(position_ranges(lines), self.root, batch_id)

    def holds(self, spark: SparkSession, batch_id: int) -> bool:
        return batch_id in finished_batches(spark, self.root)

    def ranges(self, spark: SparkSession) -> DataFrame:
        return compacted_log(spark, self.root, RANGES)

    def unseen(self, lines: DataFrame, before_batch: int | None = None) -> DataFrame:
        """The rows of ``lines`` whose ``seq`` no batch has brought, or none before ``before_batch``."""
        seen = self.ranges(lines.sparkSession)
        if before_batch is not None:
            seen = seen.filter(F.col("batch_id") < before_batch)
        seen = seen.select("span", "first_seq", "last_seq")
        found = (F.floor(lines["seq"] / SPAN) == seen["span"]) & lines["seq"].between(seen["first_seq"], seen["last_seq"])
        return lines.join(seen, found, "left_anti")

    def compact(self, spark: SparkSession) -> None:
        done = finished_batches(spark, self.root)
        if done:
            united = _united(self.ranges(spark), ["span"]).withColumn("batch_id", F.lit(done[-1]).cast("long"))
            write_version(united.select(*RANGES.names), self.root, done[-1])


def start_position_index(lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the index under ``root`` up to date with a stream of received lines."""
    w = lines.select("seq", "ingest_ts").writeStream.option("checkpointLocation", checkpoint)
    return w.foreachBatch(PositionIndex(root).add).trigger(**(trigger or {"availableNow": True})).start()
