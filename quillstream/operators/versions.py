"""Every state that a keyed table has had, as rows with the batches between which they were valid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_ranges(rows: DataFrame, key: str, batch: str, order: Sequence[str]) -> DataFrame:
    """Apply ``rows`` batch by batch and keep each state of the table.

    After a batch, a key's row is the greatest by ``order``, which may name ``batch`` itself, then by
    the other columns. Returns a row for each version: ``key``, ``valid_from`` (the batch that
    brought it), ``valid_to`` (the batch that replaced it, or null) and the other columns. A batch
    that leaves all of them as they are starts no version. Rows that are applied again change nothing.
    """
    values = [c for c in rows.columns if c not in (key, batch)]
    row = F.struct(*order, *values)
    # The best row of each batch first, so that a hot key has no more rows to order than batches.
    best = rows.groupBy(key, F.col(batch).alias("valid_from")).agg(
        F.max_by(F.struct(*values), row).alias("row"), F.max(row).alias("rank"))
    in_order = Window.partitionBy(key).orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    state = best.select(key, "valid_from", F.max_by("row", "rank").over(so_far).alias("row"))
    changes = state.withColumn("before", F.lag("row").over(in_order)).filter(~F.col("row").eqNullSafe(F.col("before")))
    return changes.select(key, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "row.*")


def as_of(versions: DataFrame, batch: int) -> DataFrame:
    """The table as its readers saw it after ``batch``."""
    return versions.filter((F.col("valid_from") <= batch) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch))) \
        .drop("valid_from", "valid_to")
