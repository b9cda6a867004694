"""Spark session settings and the shared working folder.

Every job in the library runs on whatever session the caller hands it. The helpers here only
build a local session for tests and benchmarks, and find the shared folder (the session's
checkpoint directory) where jobs write intermediate and result tables.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session running these jobs should have: UTC times, adaptive execution
# (runtime broadcast conversion, partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "tracelens", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All time columns are read and written as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the folder named by `spark.checkpoint.dir`, or the checkpoint directory already set
    on the context. Only a local session may have neither: it gets a fresh local folder. On a
    cluster no machine-local folder is shared, so a missing setting is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local[") and sc.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracelens-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "tracelens", name, uuid.uuid4().hex[:12])


def kept_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """The folder under the shared folder for a result kept across runs of one job.

    It is named after the paths, sizes and times of the input files, so a run on changed data finds
    a new folder and one on the same data finds the earlier result.
    """
    found = []
    for path in inputs:
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        files = fs.listStatus(root) if fs.exists(root) else []
        found += sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)
    key = hashlib.sha256("\n".join([*inputs, *found]).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "tracelens", name, key)


def stream_dir(spark: SparkSession, name: str, source_dir: str) -> str:
    """The folder for a stream's progress, state and result: the same for every run on one source
    folder, so that the next run goes on where the last one stopped."""
    key = hashlib.sha256(source_dir.encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "tracelens", name, key)


_code_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Makes this package importable in Spark's Python workers, once per application.

    Operators that run Python in tasks call it, so executors need no installed copy.
    """
    package = os.path.dirname(os.path.abspath(__file__))
    context = spark.sparkContext
    if context.applicationId in _code_sent_to or not os.path.isdir(package):  # a zip was sent by --py-files
        return
    parent, name = os.path.split(package)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-code-"), name)
    context.addPyFile(shutil.make_archive(archive, "zip", root_dir=parent, base_dir=name))
    _code_sent_to.add(context.applicationId)
