"""Writers: per-model and per-user datasets, stored-order heads, and stored result tables.

Datasets go to new folders; a path that already holds something is an error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.versions import latest_version, read_latest, write_version

# Writers take as many tasks as spark.sql.shuffle.partitions says, which is set for the data's size;
# adaptive execution merges small ones. No file grows beyond this many rows.
ROWS_PER_FILE = 20_000_000


def head_rows(stored: DataFrame, n: int = 1000) -> DataFrame:
    """The first n rows in stored order (needs seq_file, seq_row) with pos from 1.

    Row counts per file, which Parquet footers hold, tell which files the first n rows lie in;
    Spark then opens only those.
    """
    files = stored.groupBy("seq_file").agg(F.count(F.lit(1)).alias("rows"))
    earlier = F.sum("rows").over(Window.orderBy("seq_file").rowsBetween(Window.unboundedPreceding, -1))
    needed = files.select("seq_file", F.coalesce(earlier, F.lit(0)).alias("earlier")).where(F.col("earlier") < n)
    last_file = needed.agg(F.max("seq_file")).first()[0]
    top = stored.where((F.col("seq_file") <= F.lit(last_file)) & (F.col("seq_row") < n)).orderBy("seq_file", "seq_row").limit(n)
    pos = F.row_number().over(Window.orderBy("seq_file", "seq_row")).cast("long")
    return top.withColumn("pos", pos).drop("seq_file", "seq_row")


def _with_part(df: DataFrame, key: str) -> DataFrame:
    """A directory-safe partition value: null and empty keys get their own markers."""
    return df.withColumn(
        "_part",
        F.when(F.col(key).isNull(), F.lit("__null__"))
        .when(F.col(key) == "", F.lit("__empty__"))
        .otherwise(F.col(key)),
    )


def write_partitioned_in_order(stored: DataFrame, key: str, path: str, part_col: str | None = None) -> None:
    """Writes one dataset per value of `key` (a directory per value), keeping stored order.

    Rows are range-partitioned on (key, stored position), so one large key spreads over many
    tasks; each task writes its slice sorted, and file names follow task order, so reading a
    key's files in name order, or sorting by seq_file and seq_row, gives stored order.
    """
    part = part_col or key
    (
        stored.repartitionByRange(F.col(part), F.col("seq_file"), F.col("seq_row"))
        .sortWithinPartitions(part, "seq_file", "seq_row")
        .write.option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy(part)
        .parquet(path)
    )


def split_by_model(stored: DataFrame, path: str) -> DataFrame:
    """Writes every row (repeats kept) to the dataset of its chute_id under `path`, in stored
    order. Returns chute_id, rows and the dataset's location below `path`."""
    write_partitioned_in_order(stored, "chute_id", path)
    counts = stored.groupBy("chute_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "chute_id", "rows", F.concat(F.lit("chute_id="), F.col("chute_id")).alias("location")
    )


def split_by_user(stored: DataFrame, path: str, min_requests: int = 1000) -> DataFrame:
    """Writes the rows of each user with at least min_requests rows (repeats kept; null and
    empty user_id are each one user) in stored order. Returns user_id, requests, written."""
    counts = stored.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
    counts = counts.withColumn("written", F.col("requests") >= min_requests)
    keep = counts.where("written").select("user_id")
    chosen = stored.join(keep, on=stored["user_id"].eqNullSafe(keep["user_id"]), how="left_semi")
    write_partitioned_in_order(_with_part(chosen, "user_id"), "user_id", path, part_col="_part")
    return counts


def write_groups(df: DataFrame, key: str, path: str) -> None:
    """One dataset per value of `key`.

    Rows are range-partitioned on (key, a hash of the whole row), so a value holding a large
    share of the rows is cut into many slices written by many tasks. The hash is deterministic,
    so a retried task writes the same rows.
    """
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    slices = df.repartitionByRange(F.col(key), spread)
    slices.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(key).parquet(path)


def stored_table(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame], force_recompute: bool = False
) -> DataFrame:
    """A result table kept at `path`: as stored when a complete version exists, else computed with
    `compute()` and stored. `force_recompute` stores a new version."""
    found = latest_version(spark, path)
    if found is None or force_recompute:
        write_version(compute(), path, found[0] + 1 if found else 0)
    return read_latest(spark, path)


__all__ = [
    "head_rows",
    "split_by_model",
    "split_by_user",
    "stored_table",
    "write_groups",
    "write_partitioned_in_order",
]
