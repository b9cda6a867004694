"""Tables kept across runs as a row of versions, each in a folder of its own.

A write never touches an earlier version, and readers take the newest one that is complete, so a
run stopped halfway leaves the table as it was.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Writes `df` as one version of the table at `root` and returns the version's folder. A version
    may be written again; the later copy counts."""
    path = os.path.join(root, f"v{version}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the newest complete version (older than `before`, if given), or None."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for folder in fs.listStatus(path(root)) if fs.exists(path(root)) else []:
        name, marker = folder.getPath().getName(), path(folder.getPath(), "_SUCCESS")  # Spark writes the marker last
        if name.startswith("v") and fs.exists(marker):
            found.append((int(name[1:].partition("-")[0]), fs.getFileStatus(marker).getModificationTime(), name))
    found = [f for f in found if before is None or f[0] < before]
    return (max(found)[0], os.path.join(root, max(found)[2])) if found else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version, or None before the first one."""
    found = latest_version(spark, root)
    return spark.read.parquet(found[1]) if found else None
