"""Batch readers over Parquet tables, always with the declared schema."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quillstream.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the job tables (``raw_lines``, ``topic_records``, ``stat_snapshots``,
    ``stored_results``, ``window_results``) from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema``, matched by name and cast where that is safe. Other
    columns are left out. A missing column raises ``ValueError``."""
    missing = [c for c in schema.names if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.to(schema)


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_lines")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def stat_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stat_snapshots")


def stored_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_results")


def window_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "window_results")
