"""The model catalog: id-to-name dimension, snapshot history and a slowly changing dimension
of names with validity intervals.

Catalog snapshots are small (hundreds of models per hourly file) and do not grow with the
request trace; every step here works on exploded catalog entries, never on requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import nonblank

SNAPSHOT_NAME = r"^chutes_(\d{2})(\d{2})T(\d{2})\.json\z"


def snapshot_time(file_name: Column, year: int = 2025) -> Column:
    """The UTC hour that an hourly file's name 'chutes_MMDDTHH.json' gives; null for any other name."""
    month, day, hour = (F.regexp_extract(file_name, SNAPSHOT_NAME, i).try_cast("int") for i in (1, 2, 3))
    return F.try_make_timestamp(F.lit(year), month, day, hour, F.lit(0), F.lit(0))


def _entries(snapshots: DataFrame, *keep: str) -> DataFrame:
    """One row per catalog entry with its listing position `pos`, for entries whose id and
    name are both non-null and non-empty."""
    return (
        snapshots.select(*keep, F.posexplode("items").alias("pos", "item"))
        .select(*keep, "pos", F.col("item.chute_id").alias("chute_id"), F.col("item.name").alias("name"))
        .where(nonblank("chute_id") & nonblank("name"))
    )


def read_model_catalog(snapshots: DataFrame) -> DataFrame:
    """The latest complete snapshot (file ending in '.json', greatest fetched_at) as
    (chute_id, name); an id listed twice takes its last listed name."""
    latest = (
        snapshots.where(F.col("snapshot_file").endswith(".json"))
        .agg(F.max_by("items", "fetched_at").alias("items"))
    )
    return (
        _entries(latest)
        .groupBy("chute_id")
        .agg(F.max_by("name", "pos").alias("name"))
    )


def snapshot_times(snapshots: DataFrame, year: int = 2025) -> DataFrame:
    """snapshot_at and items of every complete hourly snapshot file."""
    return snapshots.select(snapshot_time(F.col("snapshot_file"), year).alias("snapshot_at"), "items").where("snapshot_at IS NOT NULL")


def catalog_history(snapshots: DataFrame, year: int = 2025) -> DataFrame:
    """Every complete hourly snapshot as (snapshot_at, chute_id, name).

    File names carry month, day and hour but no year, so the year is a parameter. Files that do
    not match the hourly name exactly (for example partial downloads) are skipped.
    """
    named = snapshot_times(snapshots, year)
    return (
        _entries(named, "snapshot_at")
        .groupBy("snapshot_at", "chute_id")
        .agg(F.max_by("name", "pos").alias("name"))
    )


def catalog_name_history(history: DataFrame) -> DataFrame:
    """Each model's name versions with validity intervals, from catalog_history rows.

    A version starts where a model appears with a name different from its previous version,
    or reappears after a snapshot without it; it ends (valid_to) at the first later snapshot
    where the model is absent or renamed, and is open (null) if current in the last snapshot.
    """
    snaps = history.select("snapshot_at").distinct()
    w_all = Window.orderBy("snapshot_at")
    snaps = snaps.withColumn("idx", F.row_number().over(w_all)).withColumn(
        "next_at", F.lead("snapshot_at").over(w_all)
    )
    h = history.join(snaps, on="snapshot_at", how="inner")
    w = Window.partitionBy("chute_id").orderBy("idx")
    starts = (F.lag("name").over(w).isNull()) | (F.lag("name").over(w) != F.col("name")) | (
        F.lag("idx").over(w) != F.col("idx") - 1
    )
    h = h.withColumn("_new", starts.cast("int"))
    h = h.withColumn("_ver", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return h.groupBy("chute_id", "_ver").agg(
        F.first("name").alias("name"),
        F.min("snapshot_at").alias("valid_from"),
        F.max_by("next_at", "idx").alias("valid_to"),
    ).drop("_ver")


def merge_snapshots(dimension: DataFrame, history: DataFrame) -> DataFrame:
    """Merges the catalog_history rows of one or more snapshots into the dimension that
    `catalog_name_history` made from earlier ones.

    Only snapshots later than the dimension's last change count: those up to it are merged already,
    so merging a snapshot again changes nothing. Closed versions stay as they are. Open versions
    take part as the snapshot of that last change and keep their valid_from.
    """
    last = dimension.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if last is None:
        return catalog_name_history(history)
    current = dimension.where(F.col("valid_to").isNull())
    known = current.select(F.lit(last).alias("snapshot_at"), "chute_id", "name")
    versions = catalog_name_history(known.unionByName(history.where(F.col("snapshot_at") > F.lit(last))))
    since = current.select("chute_id", F.lit(last).alias("valid_from"), F.col("valid_from").alias("_since"))
    versions = versions.join(since, ["chute_id", "valid_from"], "left")
    versions = versions.select("chute_id", "name", F.coalesce("_since", "valid_from").alias("valid_from"), "valid_to")
    return dimension.where(F.col("valid_to").isNotNull()).unionByName(versions)


def add_snapshots(dimension: DataFrame, merged: DataFrame, new: DataFrame) -> DataFrame:
    """Merges catalog_history rows of snapshots that the dimension doesn't hold yet, whatever their times.

    `merged` lists the snapshot_at of those it holds. If a new one is older than the newest of them, the
    dimension is made again from all: its versions and that list give back the snapshots held, also
    those whose files are gone.
    """
    newest = merged.agg(F.max("snapshot_at")).first()[0]
    if new.where(F.col("snapshot_at") < F.lit(newest)).isEmpty():
        return merge_snapshots(dimension, new)
    at = F.col("snapshot_at")
    valid = (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    held = dimension.join(F.broadcast(merged), valid).select("snapshot_at", "chute_id", "name")
    return catalog_name_history(held.unionByName(new))
