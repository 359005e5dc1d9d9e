"""How many messages and different texts any period had, from stored parts.

A part covers 1, 2, 4, ... hours, counted from 1970, and holds a number of messages and a sketch of
their texts. Parts can be united, so any period of whole hours is made of a few: at most two of each
length, and whole parts of the greatest length in between.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstream.streaming.sinks import compacted_log, finished_batches, write_batch, write_version

#: The longest parts cover 2 ** TOP hours, almost a year.
TOP = 13
#: Sketches of 2 ** 14 registers: a standard error below 1 %.
_REGISTER_BITS = 14
PARTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("number", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("texts", T.BinaryType()),
])


def hour_of(moment: str) -> Column:
    """The hours from 1970 to a time, in UTC."""
    return F.floor(F.unix_micros(moment) / 3_600_000_000)


def _united(parts: DataFrame) -> DataFrame:
    return parts.groupBy("level", "number").agg(F.sum("lines").alias("lines"), F.hll_union_agg("texts").alias("texts"))


def parts_of(first: Column, end: Column) -> Column:
    """The parts (``level, number``) that make up the hours from ``first`` to before ``end``."""
    parts = []
    for level in range(TOP):
        # What is left for this length begins and ends at whole parts of it. An odd border does not
        # fall on a part of twice the length.
        low, high = F.shiftright(first + ((1 << level) - 1), level), F.shiftright(end, level)
        for border, number in ((low, low), (high, high - 1)):
            odd = (low < high) & (border.bitwiseAND(F.lit(1)) == 1)
            parts.append(F.when(odd, F.struct(F.lit(level).alias("level"), number.alias("number"))))
    low, high = F.shiftright(first + ((1 << TOP) - 1), TOP), F.shiftright(end, TOP)
    longest = F.transform(F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>")),
                          lambda number: F.struct(F.lit(TOP).alias("level"), number.alias("number")))
    return F.concat(F.filter(F.array(*parts), lambda part: part.isNotNull()), longest)


class VolumeParts:
    """The parts of all batches so far, in a log under ``root``. A batch that is added again replaces
    itself. ``compact`` from time to time unites them, so that reading stays short."""

    def __init__(self, root: str):
        self.root = root

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Add messages (``ingest_ts, text``). Those without a time are left out; a null text counts as
        a message, not as a text."""
        hours = messages.select(hour_of("ingest_ts").alias("hour"), "text").filter("hour is not null") \
            .groupBy("hour").agg(F.count("*").alias("lines"), F.hll_sketch_agg("text", _REGISTER_BITS).alias("texts"))
        levels = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("hour", k).alias("number")) for k in range(TOP + 1)])
        write_batch(_united(hours.select(F.explode(levels).alias("part"), "lines", "texts").select("part.*", "lines", "texts")),
                    self.root, batch_id)

    def parts(self, spark: SparkSession) -> DataFrame:
        return compacted_log(spark, self.root, PARTS)

    def compact(self, spark: SparkSession) -> None:
        done = finished_batches(spark, self.root)
        if done:
            united = _united(self.parts(spark)).withColumn("batch_id", F.lit(done[-1]).cast("long"))
            write_version(united.select(*PARTS.names), self.root, done[-1])

    def volumes(self, periods: DataFrame) -> DataFrame:
        """For every different period (``first_hour, end_hour``, in hours from 1970, the end exclusive),
        the exact number of ``lines`` and the estimated number of ``distinct_texts``; both are 0
        where there is nothing."""
        asked = periods.select("first_hour", "end_hour").distinct()
        needed = asked.withColumn("part", F.explode_outer(parts_of(F.col("first_hour"), F.col("end_hour")))) \
            .select("first_hour", "end_hour", "part.*")
        return needed.join(self.parts(periods.sparkSession), ["level", "number"], "left").groupBy("first_hour", "end_hour").agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("texts")), F.lit(0)).cast("double").alias("distinct_texts"))
