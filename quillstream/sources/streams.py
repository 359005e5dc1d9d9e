"""Streaming sources: received lines, the topic and the snapshot landing table.

Each has a replayable file form (used at scale and in tests) and a connector form. The
file forms read with a declared schema and expose the same columns as the connectors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstream.schemas import RAW_LINES, TOPIC_RECORDS


def line_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Received lines landed as Parquet files (``seq, ingest_ts, collector, line``)."""
    reader = spark.readStream.schema(RAW_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_stream_path(path))


def line_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files, one record per LF-terminated line, stamped with the read time.

    ``lineSep`` is LF so a lone CR stays inside the line, as on the socket.
    """
    return (
        spark.readStream.option("lineSep", "\n").text(path)
        .select(F.col("value").alias("line"), F.current_timestamp().alias("ingest_ts"))
    )


def line_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """One record per text line from a TCP socket. Not replayable: use files at scale."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", port)
        .option("includeTimestamp", True).load()
        .select(F.col("value").alias("line"), F.col("timestamp").alias("ingest_ts"))
    )


def as_stream_path(path: str) -> str:
    """A file source watches a folder or glob; a single ``.parquet`` file is turned into a
    glob that matches just that file."""
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


#: How much of a landed topic one micro-batch takes when no number of files is given.
BATCH_BYTES = 128 << 20


def topic_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """The topic landed as Parquet files with the consumer's columns (``partition, offset,
    timestamp, topic, key, value``). A micro-batch takes so many files, or as many as fit in
    ``max_bytes_per_trigger`` (one at least), so that it does not grow with the topic."""
    reader = spark.readStream.schema(TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(as_stream_path(path))


def topic_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       group_prefix: str = "quillstream", starting_offsets: str = "earliest") -> DataFrame:
    """One Kafka topic, values only; offsets live in the query checkpoint."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("groupIdPrefix", group_prefix)
        .load()
        .select("partition", "offset", "timestamp", "topic", "key", "value")
    )


def landing_steps(records: DataFrame, least: int, step_rows: int = 4_000_000, file_rows: int = 500_000) -> tuple[int, int]:
    """In how many steps to land ``records``, and in how many files each. There are at least ``least``
    steps, and more where one would exceed ``step_rows``, so that no micro-batch grows with the topic."""
    rows = records.count()
    steps = max(least, -(-rows // step_rows))
    return steps, max(1, rows // steps // file_rows)


def land_in_order(records: DataFrame, path: str, steps: int = 8, files: int = 1) -> str:
    """Land topic records in ``path`` as a consumer receives them: by broker time, partition and
    offset, one step after the other. A file stream takes up files in the order of their landing.

    The ``files`` of a step are written side by side; a stream that takes as many per trigger reads
    them together.
    """
    staged = path.rstrip("/") + "-staged"
    order = ["timestamp", "partition", "offset"]
    records.repartitionByRange(steps * files, *order).withColumn("step", F.floor(F.spark_partition_id() / files).cast("int")) \
        .write.partitionBy("step").parquet(staged)
    landed = records.sparkSession.read.schema(T.StructType([*records.schema, T.StructField("step", T.IntegerType())])).parquet(staged)
    for k in range(steps):
        step = landed.filter(F.col("step") == k).drop("step")
        # Dealt in turn, so that no file of a step is missing.
        (step.repartition(files) if files > 1 else step.coalesce(1)).sortWithinPartitions(*order).write.mode("append").parquet(path)
    return path
