"""Tables that jobs write, in two forms that survive replays and lost executors.

A log table keeps the rows of each batch in a ``batch_id=N`` folder of its own. A batch that is
replayed after a failure replaces its folder, so it never adds rows. A versioned table is
replaced whole: every version gets a new folder, and readers take the newest finished one.
Superseded folders stay until a retention rule of the storage removes them.
"""

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstream.operators.windows import latest_per_key
from quillstream.schemas import RESULT, RESULT_COLUMNS, WINDOW_RESULTS


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders matching ``pattern`` whose write has finished."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    found = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(jpath)
    return [s.getPath().getParent().getName() for s in found or []]


def _batch_dir(root: str, batch_id: int | str) -> str:
    return os.path.join(root, "log", f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(_batch_dir(root, batch_id))


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches that a log holds whole."""
    return sorted(int(name.split("=")[1]) for name in _finished(spark, _batch_dir(root, "*")))


def read_log(spark: SparkSession, root: str, schema: T.StructType = WINDOW_RESULTS) -> DataFrame:
    """All rows written so far: ``batch_id``, from the folder names, and the other columns of
    ``schema``."""
    full = T.StructType([T.StructField("batch_id", T.LongType()), *[f for f in schema if f.name != "batch_id"]])
    if not finished_batches(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(os.path.join(root, "log")).select(*full.names)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as a version of the table under ``root``. Readers see it once it is whole."""
    df.write.parquet(os.path.join(root, f"version={version}-{uuid.uuid4().hex[:8]}"))


def newest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the newest finished version, or None."""
    names = _finished(spark, os.path.join(root, "version=*"))
    found = [(int(n.split("=")[1].split("-")[0]), os.path.join(root, n)) for n in names]
    return max(found, default=None)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Replace the table under ``root`` by ``df`` in one step and read it back. ``df`` may read
    the version that it replaces."""
    spark = df.sparkSession
    newest = newest_version(spark, root)
    write_version(df, root, newest[0] + 1 if newest else 0)
    return spark.read.schema(df.schema).parquet(newest_version(spark, root)[1])


def result_version() -> list:
    """A window row's rank among rows of the same key: later window, later batch, longer content."""
    return [F.col("window_end"), F.col("batch_id"), F.size("content")]


class UpsertSink:
    """Result table with one row per key: a later window replaces the whole earlier row.

    Use as ``writeStream.foreachBatch(UpsertSink(path))``. Each batch is reduced to one row
    per key first, since one batch can close several windows of one key.
    """

    def __init__(self, root: str, keys: Sequence[str] = ("hash",)):
        self.root, self.keys = root, list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        latest = latest_per_key(rows, self.keys, result_version())
        write_batch(latest.select(*[c for c in WINDOW_RESULTS.names if c != "batch_id"]), self.root, batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        """Each key's latest row: the result columns, and key columns that are not among them."""
        extra = [k for k in self.keys if k not in RESULT_COLUMNS]
        return latest_per_key(self._rows(spark), self.keys, result_version()).select(*RESULT_COLUMNS, *extra)

    def compact(self, spark: SparkSession) -> None:
        """Resolve the batches so far into one row per key, so that reading starts from there."""
        done = finished_batches(spark, self.root)
        if done:
            write_version(latest_per_key(self._rows(spark), self.keys, result_version()), self.root, done[-1])

    def _rows(self, spark: SparkSession) -> DataFrame:
        return compacted_log(spark, self.root, WINDOW_RESULTS)


def compacted_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest compacted version of a log, whose number is the last batch in it, and all later
    batches."""
    log = read_log(spark, root, schema)
    newest = newest_version(spark, root)
    if newest is None:
        return log
    return log.filter(F.col("batch_id") > newest[0]).unionByName(spark.read.schema(log.schema).parquet(newest[1]))


class AppendSink:
    """Unkeyed results log: every row kept, a replayed batch id adding nothing.

    A running job's batches have a folder each. Batches that are appended together share one, since
    thousands of folders would take longer than their rows.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._together(batch.sparkSession).filter(F.col("batch_id") == batch_id).isEmpty():
            write_batch(batch.drop("batch_id"), self.root, batch_id)

    def append_batches(self, rows: DataFrame) -> None:
        """Append the rows of several batches, told apart by their ``batch_id``, in one job. Batches
        that the log holds already are left out."""
        held = self.table(rows.sparkSession).select("batch_id").distinct()
        rows.join(held, "batch_id", "left_anti").select(*WINDOW_RESULTS.names) \
            .write.parquet(os.path.join(self.root, "together", f"batches-{uuid.uuid4().hex}"))

    def table(self, spark: SparkSession) -> DataFrame:
        return read_log(spark, self.root).unionByName(self._together(spark)).select(*WINDOW_RESULTS.names)

    def _together(self, spark: SparkSession) -> DataFrame:
        root = os.path.join(self.root, "together")
        found = [os.path.join(root, name) for name in _finished(spark, os.path.join(root, "batches-*"))]
        return spark.read.schema(WINDOW_RESULTS).parquet(*found) if found else spark.createDataFrame([], WINDOW_RESULTS)


def register_result_table(spark: SparkSession, name: str, path: str, recreate: bool = False) -> DataFrame:
    """Declare the typed result table (hash is its key) over ``path``, creating it if
    absent. The table is external, so recreating drops only the definition: stored rows
    survive re-registration. A managed table's rows would go with its definition, so
    recreating over one is refused."""
    if recreate and spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; dropping its definition would delete its rows")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RESULT.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{path}' "
              f"TBLPROPERTIES ('primary_key' = 'hash')")
    return spark.table(name)


def export_by_day(rows: DataFrame, path: str) -> DataFrame:
    """Write result rows into one folder per ``day``, replacing only the days present, and read
    the folders back."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def land_lines(lines: DataFrame, path: str, landing: int = 0) -> DataFrame:
    """Land received lines in one folder per collector, UTC day and ``landing``, and read all lines
    back. A landing that is repeated replaces its own lines and no others. The files keep collector
    and day too: folder names cannot tell an empty collector from none."""
    (lines.withColumns({"of_collector": F.col("collector"), "of_day": F.col("day"), "landing": F.lit(landing)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("of_collector", "of_day", "landing").parquet(path))
    return lines.sparkSession.read.schema(lines.schema).parquet(path).select(*lines.columns)
