"""Readers for the request-log tables.

Tables are Parquet datasets named after the table inside a source folder. Readers return lazy
DataFrames, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INVOCATION_COLUMNS = [
    "invocation_id",
    "chute_id",
    "function_name",
    "user_id",
    "started_at",
    "completed_at",
    "input_tokens",
    "output_tokens",
    "ttft",
]

DAY_REQUEST_COLUMNS = [
    "chute_id",
    "timestamp",
    "input_tokens",
    "output_tokens",
    "ttft",
    "duration",
    "completion_tps",
]


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_invocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirty-day request trace, one row per logged request (repeats included)."""
    return read_table(spark, source_dir, "invocations")


def read_day_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-day request trace in the older layout."""
    return read_table(spark, source_dir, "day_requests")


def read_catalog_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly saved copies of the model catalog, one row per saved file."""
    return read_table(spark, source_dir, "catalog_snapshots")


def read_trace_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw exported CSV files, one row per line."""
    return read_table(spark, source_dir, "trace_files")


def stored_order(df: DataFrame) -> DataFrame:
    """Add `seq_file` and `seq_row`: the stored position of each row (file, row index).

    Parquet row indexes come from the scan's hidden metadata, so the order survives any
    shuffle and does not depend on how splits were assigned to tasks.
    """
    return df.withColumn("seq_file", F.col("_metadata.file_path")).withColumn(
        "seq_row", F.col("_metadata.row_index")
    )


def seq_columns() -> list[Column]:
    return [F.col("seq_file"), F.col("seq_row")]
