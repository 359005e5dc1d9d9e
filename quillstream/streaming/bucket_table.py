"""A keyed table that a batch rewrites only where it must.

Rows lie in buckets by the hash of their key, each bucket in a folder of its own. A batch reads and
rewrites the buckets that its keys fall into. A manifest then names every bucket's folder, and
readers change over to it in one step. Superseded folders stay for readers that still use them,
until a retention rule of the storage removes them.
"""

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstream.operators.windows import latest_per_key
from quillstream.schemas import WINDOW_RESULTS
from quillstream.streaming.sinks import newest_version, result_version, write_version


class BucketTable:
    """One row per key: the latest window's, then the latest batch's, then that of the longest content.

    Use as ``writeStream.foreachBatch(BucketTable(path))``, or call it with any rows and a batch
    number. A batch whose number the table has already reached is a replay and changes nothing.
    ``buckets`` is fixed with the first batch; one should fit a task's memory several times.
    """

    def __init__(self, root: str, keys: Sequence[str] = ("hash",), buckets: int = 64, schema: T.StructType = WINDOW_RESULTS):
        self.root, self.keys, self.buckets, self.schema = root, list(keys), buckets, schema

    def folders(self, spark: SparkSession) -> dict[int, str]:
        """The folder of every bucket that has rows."""
        newest = newest_version(spark, os.path.join(self.root, "manifest"))
        if newest is None:
            return {}
        return {r["bucket"]: r["path"] for r in spark.read.schema("bucket int, path string").parquet(newest[1]).collect()}

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*folders)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, manifest = batch.sparkSession, os.path.join(self.root, "manifest")
        newest = newest_version(spark, manifest)
        if newest and newest[0] >= batch_id:
            return
        rows = batch if "batch_id" in batch.columns else batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        latest = latest_per_key(rows.select(*self.schema.names), self.keys, result_version()).persist()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = [r["bucket"] for r in latest.select(bucket.alias("bucket")).distinct().collect()]  # at most ``buckets``
        folders = self.folders(spark)
        stored = self._rows(spark, [folders[k] for k in touched if k in folders])
        merged = latest_per_key(stored.unionByName(latest), self.keys, result_version())
        written = os.path.join(self.root, "data", f"{batch_id}-{uuid.uuid4().hex[:8]}")
        merged.withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(written)
        latest.unpersist()
        folders |= {k: os.path.join(written, f"_bucket={k}") for k in touched}
        write_version(spark.createDataFrame(sorted(folders.items()), "bucket int, path string").coalesce(1), manifest, batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        """The newest finished state, with the columns of the table's schema."""
        return self._rows(spark, list(self.folders(spark).values()))
