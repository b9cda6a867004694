"""Saved catalog files: JSON copies of the model catalog, one file an hour, as a folder on storage
holds them.

A download may have been cut off, or an error page saved in place of the catalog. Such files are
skipped and reported; they never stop a job. What counts as one complete JSON object is decided by
Spark's own parser, so files are read and checked by many tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expr import nonblank
from ..functions.materialize import materialize
from .catalog import snapshot_time

log = logging.getLogger(__name__)


def read_catalog_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files in `folder` as file_name and content, subfolders left out."""
    files = spark.read.format("binaryFile").load(folder).select(F.regexp_extract("path", "[^/]*$", 0).alias("file_name"), "content")
    # Spark plans no task for a file without content.
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    empty = [(f.getPath().getName(), bytearray()) for f in found if f.isFile() and f.getLen() == 0]
    return files.unionByName(spark.createDataFrame(empty, files.schema))


def _complete_json(text: Column) -> Column:
    """The text's one JSON value, or null. The parser stops after a first value and ignores what follows,
    so the text must also be the only element of an array and the only value of an object."""
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"file":'), text, F.lit("}")))
    alone = F.size(F.try_variant_get(in_array, "$", "array<variant>")) == 1
    return F.when(alone & in_object.isNotNull(), F.try_parse_json(text))


def check_catalog_files(files: DataFrame, year: int = 2025) -> DataFrame:
    """One row per file: file_name, snapshot_at, entries (the catalog's items) and reason.

    `reason` is null for a file that counts, else 'name' (not 'chutes_MMDDTHH.json' with a real date and
    hour; partial downloads are named otherwise), 'encoding' (not UTF-8), 'json' (not one complete JSON
    value, or a key twice in one object) or 'items' (no array of that name at the top). `year` completes the name's date.
    """
    text = F.col("content").cast("string")
    read = files.select(
        "file_name",
        snapshot_time(F.col("file_name"), year).alias("snapshot_at"),
        F.coalesce(F.expr("is_valid_utf8(cast(content AS string))"), F.lit(False)).alias("_utf8"),
        F.when(F.expr("is_valid_utf8(cast(content AS string))"), _complete_json(text)).alias("_json"),
    )
    read = read.withColumn("entries", F.try_variant_get("_json", "$.items", "array<variant>"))
    reason = (
        F.when(F.col("snapshot_at").isNull(), "name")
        .when(~F.col("_utf8"), "encoding")
        .when(F.col("_json").isNull(), "json")
        .when(F.col("entries").isNull(), "items")
    )
    return read.select("file_name", "snapshot_at", "entries", reason.alias("reason"))


def _typed(entry: str, field: str, kind: str) -> Column:
    """A field of a JSON object if it has this type, else null."""
    value = F.try_variant_get(entry, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == kind.upper(), F.try_variant_get(entry, f"$.{field}", kind))


def catalog_entries(checked: DataFrame) -> DataFrame:
    """One row per snapshot and model from `check_catalog_files` rows: snapshot_at, chute_id, name, public and
    created_at. Entries whose id or name is no text or empty are left out; of several entries for one
    id the last listed counts."""
    entries = checked.where("reason IS NULL").select("snapshot_at", F.posexplode("entries").alias("pos", "entry"))
    entries = entries.select(
        "snapshot_at",
        "pos",
        _typed("entry", "chute_id", "string").alias("chute_id"),
        _typed("entry", "name", "string").alias("name"),
        _typed("entry", "public", "boolean").alias("public"),
        F.try_to_timestamp(_typed("entry", "created_at", "string")).alias("created_at"),
    ).where(nonblank("chute_id") & nonblank("name"))
    last = F.max(F.struct("pos", "name", "public", "created_at")).alias("last")
    return entries.groupBy("snapshot_at", "chute_id").agg(last).select("snapshot_at", "chute_id", "last.name", "last.public", "last.created_at")


def latest_catalog(entries: DataFrame) -> DataFrame:
    """The newest snapshot of `catalog_entries` rows as a dimension of chute_id and name, the form in which
    the operators take a catalog."""
    newest = entries.agg(F.max("snapshot_at").alias("newest"))
    return entries.join(F.broadcast(newest), F.col("snapshot_at") == F.col("newest")).select("chute_id", "name")


def ingest_folder(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """`catalog_entries` of all saved files in `folder`; skipped files are logged with the reason."""
    checked = materialize(check_catalog_files(read_catalog_folder(spark, folder), year))
    for file in checked.where("reason IS NOT NULL").select("file_name", "reason").collect():
        log.warning("skipped catalog file %s: %s", file["file_name"], file["reason"])
    return catalog_entries(checked)
