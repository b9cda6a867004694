"""Mixing sources to target weights that change during training.

Each source has a weight schedule over training progress (0 to 1). The integral of the schedule
fixes how many words the source contributes; the inverse of its running integral says at which
progress a given word of the source is due. Documents of a source are laid end to end in a
random but repeatable order, over again when the source is short, and each copy gets the
position at which the schedule demands its first word.

Running totals inside a source are built from totals of 1,024 hash slices, so a source holding
a third of all documents is spread over as many tasks as any other data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from .lets import let

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 10


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_schedule(docs: DataFrame, source_column: str = "source", weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """A schedule for corpora without a curated one: `weights` repeat over the sources in code
    point order, null last. Sources of the largest weight fade from one and a half times their
    weight to half of it during training; the others grow the opposite way."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights))
    start = F.when(weight == max(weights), 1.5).otherwise(0.5)
    knot = lambda at, w: F.struct(F.lit(float(at)).alias("at"), w.alias("weight"))
    return sources.select("source", F.array(knot(0, weight * start), knot(1, weight * (2 - start))).alias("knots"))


def _segments(knots: Column) -> Column:
    """Linear pieces between neighbouring knots, each with the integral before it and its own."""
    area = lambda a, b: (b["at"] - a["at"]) * (a["weight"] + b["weight"]) / 2

    def pieces(k: Column) -> Column:
        areas = F.transform(F.slice(k, 2, F.size(k)), lambda b, i: area(F.get(k, i), b))
        return F.transform(
            areas,
            lambda a, i: F.struct(
                F.aggregate(F.slice(areas, 1, i), F.lit(0.0), lambda s, x: s + x).alias("before"),
                a.alias("area"),
                F.get(k, i)["at"].alias("at"),
                F.get(k, i)["weight"].alias("weight"),
                ((F.get(k, i + 1)["weight"] - F.get(k, i)["weight"]) / F.nullif(F.get(k, i + 1)["at"] - F.get(k, i)["at"], F.lit(0.0))).alias("slope"),
            ),
        )

    return let(F.array_sort(knots), pieces)


def _due(segments: Column, demand: Column) -> Column:
    """Progress at which a schedule's running integral reaches `demand`."""

    def inside(s: Column) -> Column:
        rest = F.least(demand - s["before"], s["area"])
        # The root of weight*x + slope*x^2/2 = rest, in the form that also holds for slope 0.
        root = s["weight"] + F.sqrt(F.greatest(s["weight"] ** 2 + 2 * s["slope"] * rest, F.lit(0.0)))
        return s["at"] + F.coalesce(2 * rest / F.nullif(root, F.lit(0.0)), F.lit(0.0))

    reached = F.filter(segments, lambda s: (s["area"] > 0) & (s["before"] <= demand))
    return let(F.element_at(F.when(F.size(reached) > 0, reached), -1), inside)


def _targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Words each source contributes: the whole corpus size shared by weight, no source above
    `max_repeats` times its own size, and what that leaves over shared again among the others.

    Filling sources in order of size over weight, the common level is the largest that any
    prefix of full sources implies. The table has one row per scheduled source.
    """
    limit, weight = F.col("source_size") * float(max_repeats), F.col("weight")
    order = Window.orderBy((limit / weight).asc_nulls_last(), "key")
    full = F.coalesce(F.sum(F.when(weight > 0, limit)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    implied = sources.withColumn("weight", F.nullif(weight, F.lit(0.0)))
    implied = implied.withColumn("_level", (F.sum("source_size").over(everything) - full) / F.nullif(open_weight, F.lit(0.0)))
    return implied.withColumn("_level", F.max("_level").over(everything)).withColumn(
        "target", F.coalesce(F.least(limit, F.col("_level") * weight), F.lit(0.0))
    )


def _source_key(source: Column) -> Column:
    """A source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _mark(id_: Column, source: Column, size: Column) -> Column:
    """What the mix knows of a document, as one number."""
    return F.xxhash64(id_, _source_key(source), size.cast("long"))


def mix(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    max_repeats: int = 3,
) -> DataFrame:
    """One row per document, sorted by training position: what the mix takes from it and when.

    `schedule` has one row per source: source and knots, an array of (at, weight) with `at` from 0
    to 1, joined by straight lines. `size` is a document's size in words. The result has the id,
    size, source_size, target (words wanted from the source), taken (words the mix takes, repeats
    counted) and positions, the progress at which each copy is due. The last copy taken from a
    source stops where the target is met, so taken words add up to the target, rounded.

    Documents of unscheduled sources and empty documents are returned with nothing taken. A null
    source is a source of its own. Rows with equal ids are separate documents. The order within a
    source follows a hash of id and size, so reruns agree.
    """
    plan = _plan(docs, schedule, size, id_column, source_column, max_repeats).drop("mark")
    return plan.withColumnRenamed("id", id_column).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), id_column)


def _plan(docs: DataFrame, schedule: DataFrame, size: Column, id_column: str, source_column: str, max_repeats: int) -> DataFrame:
    """The rows of `mix` in no order, each with its document's `_mark`."""
    source = F.col(source_column)
    rows = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            _source_key(source).alias("key"),
            size.cast("long").alias("size"),
            _mark(F.col(id_column), source, size).alias("mark"),
        )
        .withColumn("hash", F.xxhash64("id", "size"))
        .withColumn("slice", F.shiftrightunsigned("hash", 64 - SLICE_BITS).cast("int"))
    )
    slices = rows.groupBy("key", "slice").agg(F.sum("size").alias("slice_size"))
    wanted = schedule.select(_source_key(F.col("source")).alias("key"), _segments(F.col("knots")).alias("segments")).withColumn(
        "weight", F.aggregate("segments", F.lit(0.0), lambda s, x: s + x["area"])
    )
    sources = slices.groupBy("key").agg(F.sum("slice_size").alias("source_size")).join(wanted, "key", "left")
    sources = _targets(sources, max_repeats).select("key", "source_size", "target", "weight", "segments")
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("key", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("start")).join(sources, "key")

    inside = Window.partitionBy("key", "slice").orderBy("hash", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("_upto", F.sum("size").over(inside))
        .join(starts, ["key", "slice"])
        .withColumn("_first", F.col("start") + F.col("_upto") - F.col("size"))
        .withColumn("_wanted", F.round("target").cast("long"))
    )
    copies = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(max_repeats - 1)),
            lambda n: let(
                n * F.col("source_size") + F.col("_first"),
                lambda at: F.struct(
                    F.greatest(F.lit(0), F.least(F.col("size"), F.col("_wanted") - at)).alias("taken"),
                    _due(F.col("segments"), F.col("weight") * at / F.nullif(F.col("_wanted"), F.lit(0))).alias("position"),
                ),
            ),
        ),
        lambda c: c["taken"] > 0,
    )
    return placed.withColumn("_copies", copies).select(
        "id",
        "size",
        "source_size",
        "target",
        F.aggregate("_copies", F.lit(0).cast("long"), lambda s, c: s + c["taken"]).alias("taken"),
        F.transform("_copies", lambda c: c["position"]).alias("positions"),
        "mark",
    )


def mixed_documents(
    docs: DataFrame, schedule: DataFrame, size: Column, id_column: str = "doc_id", source_column: str = "source", max_repeats: int = 3
) -> DataFrame:
    """The rows of `docs` in training order, each as often as the mix takes it.

    Documents stay whole: a copy of which the mix takes less than half is left out. Rows with equal ids
    are separate documents; those that also agree in source and size share out their places by a hash
    of the row.
    """
    times = F.coalesce(F.round(F.col("taken") / F.nullif(F.col("size"), F.lit(0))).cast("int"), F.lit(0))
    places = F.sort_array(F.collect_list(F.slice("positions", F.lit(1), times)))
    due = _plan(docs, schedule, size, id_column, source_column, max_repeats).groupBy(F.col("mark").alias("_mix_mark")).agg(places.alias("_mix_at"))
    row = F.xxhash64(*[docs[f.name] for f in docs.schema if "map<" not in f.dataType.simpleString()])
    alike = Window.partitionBy("_mix_row").orderBy("_mix_hash")
    numbered = docs.withColumns({"_mix_row": _mark(F.col(id_column), F.col(source_column), size), "_mix_hash": row})
    numbered = numbered.withColumn("_mix_number", F.row_number().over(alike))
    return (
        numbered.join(due, F.col("_mix_row") == F.col("_mix_mark"))
        .select(*docs.columns, F.explode(F.get("_mix_at", F.col("_mix_number") - 1)).alias("_mix_position"))
        .repartitionByRange("_mix_position")
        .sortWithinPartitions("_mix_position")
        .drop("_mix_position")
    )
