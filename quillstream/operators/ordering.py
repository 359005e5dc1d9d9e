"""Running maxima over a global order without funnelling all rows through one task.

The order is cut into buckets; each bucket is ordered on its own task and only one
summary row per bucket crosses into a single ordered pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_of_earlier(df: DataFrame, bucket: Column, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows strictly earlier in ``order``.

    ``bucket`` must be non-decreasing in ``order`` (e.g. a truncated time or ``seq div B``).
    Null when no earlier row has a value.
    """
    staged = df.withColumn("_bkt", bucket)
    w_in = Window.partitionBy("_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summary = staged.groupBy("_bkt").agg(F.max(value).alias("_bmax"))
    # One row per bucket: the only single-task step, sized by the number of buckets.
    w_b = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select("_bkt", F.max("_bmax").over(w_b).alias("_before"))
    within = staged.withColumn("_inside", F.max(value).over(w_in))
    joined = within.join(prefix, "_bkt", "left")
    return joined.withColumn(out, F.greatest("_inside", "_before")).drop("_bkt", "_inside", "_before")
