"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row per distinct text ever kept. New
rows are grouped by digest, an anti-join finds the digests that the index lacks, and those are
appended. The join reads the index bucket by bucket, without moving it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstream.config import saved

_INDEX = "digest string, keep_id long"


def text_digest(text: str):
    """SHA-256 of the UTF-8 text, in lower-case hexadecimal; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def create_index(spark: SparkSession, table: str, buckets: int = 64) -> None:
    """Create the digest index ``table`` if it does not exist. A corpus of 100 TB wants some
    thousands of buckets."""
    if not spark.catalog.tableExists(table):
        _append(spark.createDataFrame([], _INDEX), table, buckets)


def _append(rows: DataFrame, table: str, buckets: int) -> None:
    rows.write.format("parquet").bucketBy(buckets, "digest").sortBy("digest").mode("append").saveAsTable(table)


def assign_copies(docs: DataFrame, table: str, buckets: int = 64,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the new texts of ``docs`` to the index ``table`` and say which rows stay.

    Returns one row per row: ``doc_id``, ``keep_id`` (the id of the row that stays for this
    text), ``group_size`` (rows of ``docs`` with the text), ``kept`` and ``text_sha256``. Of
    equal texts the largest id stays, unless the index held the text already: then that
    earlier row does. Running the same ``docs`` again gives the same answer.

    Null texts count as empty. Of rows that share id and text one is kept. A null id is smaller
    than any other; if a group has no other, one of its rows is kept with a null ``keep_id``.
    A table without rows changes nothing. Other columns are ignored.
    """
    copies = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(text_col).alias("digest"))
                   .groupBy("digest", "doc_id").agg(F.count("*").alias("n")), "digests")
    groups = saved(copies.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size")),
                   "digest-groups")
    spark = docs.sparkSession
    create_index(spark, table, buckets)
    fresh = groups.select("digest", "keep_id").join(spark.table(table).hint("merge"), "digest", "left_anti")
    _append(fresh, table, buckets)
    settled = saved(groups.drop("keep_id").join(spark.table(table).hint("merge"), "digest"), "digest-groups")
    # Both sides are plain scans, so Spark can split the partition of a text with very many copies.
    return copies.join(settled, "digest").select(
        "doc_id", "keep_id", "group_size", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"),
        F.col("digest").alias("text_sha256")) \
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def keep_one_copy(docs: DataFrame, table: str, buckets: int = 64,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``assign_copies`` keeps, with all their columns."""
    kept = assign_copies(docs, table, buckets, id_col, text_col).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest"))
    # A row travels as one column, whatever its columns are called.
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), text_digest(text_col).alias("digest"))
    found = keyed.join(kept, F.col("digest").eqNullSafe(F.col("kept_digest")) & F.col("id").eqNullSafe(F.col("kept_id")))
    # Rows that share id and text all match; one of them stays.
    return found.dropDuplicates(["kept_id", "kept_digest"]).select("row.*")
