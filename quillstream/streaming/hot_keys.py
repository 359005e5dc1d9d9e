"""Running estimate of the heaviest text keys on the topic stream, with bounded state.

The state is one frequency sketch. That of batch N is made from the sketch of the batch before
and the records of batch N, and has a folder of its own, so a replayed batch counts nothing twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstream.functions.events import valid_events
from quillstream.streaming.sinks import finished_batches, write_batch


class HotKeySummary:
    """``foreachBatch`` callback that keeps a sketch of at most ``items`` keys under ``root``."""

    def __init__(self, root: str, items: int = 50_000, key: str = "tweet_hash"):
        self.root, self.items, self.key = root, items, key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sketch = batch.agg(F.expr(f"approx_top_k_accumulate({self.key}, {self.items})").alias("sketch"),
                           F.count(F.lit(1)).alias("n"))
        earlier = [b for b in finished_batches(batch.sparkSession, self.root) if b < batch_id]
        if earlier:
            sketch = sketch.unionByName(self._read(batch.sparkSession, earlier[-1])).agg(
                F.expr(f"approx_top_k_combine(sketch, {self.items})").alias("sketch"), F.sum("n").alias("n"))
        write_batch(sketch, self.root, batch_id)

    def latest(self, spark: SparkSession) -> DataFrame:
        """One row: the newest ``sketch`` and the ``n`` records in it. Without any batch it is that of no records."""
        done = finished_batches(spark, self.root)
        if not done:
            self(spark.createDataFrame([], f"{self.key} string"), 0)
        return self._read(spark, done[-1] if done else 0)

    def _read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{self.root}/log/batch_id={batch_id}")


def start_hot_keys(topic: DataFrame, root: str, checkpoint: str, items: int = 50_000,
                   trigger: dict | None = None) -> StreamingQuery:
    valid = valid_events(topic).select("tweet_hash")
    w = valid.writeStream.option("checkpointLocation", checkpoint).foreachBatch(HotKeySummary(root, items))
    return w.trigger(**(trigger or {"availableNow": True})).start()


def heavy_keys(summary: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Keys whose estimate reaches ``report_share`` of all records seen. Estimates are off by at most
    3.5 / ``items`` of them, so every key above 1 % is reported and none below 0.5 %."""
    most = int(2 / report_share)  # more keys than can reach the share
    keys = summary.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("k"))
    return keys.filter(F.col("k.count") >= F.col("n") * report_share).select(
        F.col("k.item").alias("tweet_hash"), F.col("k.count").alias("records"))
