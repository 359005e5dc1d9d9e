"""Stored results filed by their texts, so that a few texts are found without reading the table.

Entries are sorted by a hash of the text. Parquet keeps the range of hashes of every page of a file,
and a lookup reads only the pages whose range holds a hash that it asks for.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstream.schemas import COUNTER_COLUMNS
from quillstream.streaming.sinks import newest_version, replace_table

#: Hashes with the same leading bits are asked for as one range: 64 ranges at most.
_RANGE_BITS = 6
_FOUND = ["hash", "copies", "timestamp", *COUNTER_COLUMNS]


class TextIndex:
    """An index of result rows under ``root``."""

    def __init__(self, root: str):
        self.root = root

    def replace(self, results: DataFrame) -> None:
        """File ``results`` (one row per hash) by each different text of their content, in place of
        what was filed before. Null texts and rows without content are not filed."""
        others = ["hash", "timestamp", *COUNTER_COLUMNS]
        entries = results.select(F.explode("content").alias("text"), *others).filter("text is not null") \
            .groupBy("text", *others).agg(F.count("*").cast("int").alias("copies")) \
            .withColumn("text_key", F.xxhash64("text"))
        # The hash splits a text that is stored under very many keys.
        replace_table(entries.repartitionByRange("text_key", "hash").sortWithinPartitions("text_key"), self.root)

    def near(self, spark: SparkSession, texts: DataFrame) -> DataFrame:
        """The entries that lie in the ranges of hashes that ``texts`` (``text, text_key``) span."""
        schema = f"text string, hash string, timestamp string, {', '.join(f'{c} long' for c in COUNTER_COLUMNS)}, copies int, text_key long"
        newest = newest_version(spark, self.root)
        ranges = texts.groupBy(F.shiftright("text_key", 64 - _RANGE_BITS)).agg(F.min("text_key"), F.max("text_key")).collect()
        if newest is None or not ranges:
            return spark.createDataFrame([], schema)
        wanted = reduce(or_, [F.col("text_key").between(low, high) for _, low, high in ranges])
        return spark.read.schema(schema).parquet(newest[1]).filter(wanted)

    def lookup(self, texts: DataFrame) -> DataFrame:
        """What is filed under each different text of ``texts`` (a column ``text``), compared exactly:
        ``text``, then ``hash``, ``copies`` (how often the row's content holds the text), ``timestamp``
        and counters. A text that is nowhere has one row, with 0 copies. Null texts are left out."""
        asked = texts.select("text").filter("text is not null").distinct().withColumn("text_key", F.xxhash64("text"))
        found = asked.join(self.near(texts.sparkSession, asked), ["text_key", "text"], "left")
        return found.select("text", *_FOUND).fillna(0, "copies")
