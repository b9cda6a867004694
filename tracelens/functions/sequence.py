"""Ordered scans within groups that never hold a whole group in one task.

A plain `Window.partitionBy(group).orderBy(...)` sends every row of a group to one task, and
one model can hold a large share of the trace. `sequenced` instead cuts each group into
chunks with a caller-supplied chunk key that never decreases along the order (a time bucket
or a value bucket), runs the window per (group, chunk), and repairs the chunk boundaries with
a per-chunk summary: the running total of earlier chunks and the nearest rows of the neighbouring
non-empty chunks. The rows are shuffled once and stored with their window results. Only groups of more
than LARGE_GROUP rows are cut, so the summary, made from the stored rows, stays small however many groups
there are, and joins them without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .expr import col
from .materialize import materialize

# Rows that one task may put in order; larger groups are cut into chunks.
LARGE_GROUP = 500_000


def large_groups(df: DataFrame, by: Sequence[str], most: int | None = None, sizes: DataFrame | None = None) -> DataFrame | None:
    """Hashes (`_group`) of the groups of more than `most` rows (LARGE_GROUP at most), stored, or None if there
    are none. Two groups with one hash count together, so a small group may be taken for a large one.

    `sizes`, a small table of `by` and `rows`, saves reading `df` to count its groups. It holds every group,
    with its number of rows or more."""
    most = min(most or LARGE_GROUP, LARGE_GROUP)
    if sizes is not None:
        found = sizes.where(F.col("rows") > most).select(group_hash(by)).distinct()
    elif df.limit(most + 1).count() <= most:
        return None
    else:
        found = df.groupBy(group_hash(by)).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    found = materialize(found.select("_group"))
    return None if found.isEmpty() else found


def group_hash(by: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *[F.col(c) for c in by]).alias("_group")


def sequenced(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column | str,
    *,
    weight: str | Column | None = None,
    carry: Sequence[str] = (),
    distinct_on: str | None = None,
    pos: str = "_pos",
    total: str = "_total",
    prev_prefix: str = "prev_",
    sums: dict[str, Column] | None = None,
    highest: dict[str, Column] | None = None,
    following: bool = False,
    back: int = 0,
    back_of: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Running position and previous-row values within each group of `by`.

    Adds `pos`: the running sum of `weight` (1 per row when None) up to and including the row,
    in `order` within its group; `total`: the group's total weight; and `prev_<c>` for each
    column in `carry`: its value on the previous row of the group (null on the first row). With
    `following`, `next_<c>` is its value on the next row (null on the last).

    `chunk` must never decrease along `order` within a group, and `order` should be a total
    order when positions or previous rows matter. Rows with a null in `by` are left out. With
    `distinct_on`, rows repeating that column within a (group, chunk) are dropped first;
    repeats must be exact copies, so they share the chunk. One shuffle then serves the
    de-duplication and the window. All columns of `df` are stored, so pass only those needed.

    `sums` maps output names to further columns whose running sums (inclusive) are wanted, `highest` to those
    whose running maxima are.

    `back_<c>`, for each column or running sum c in `back_of`, is its value `back` rows earlier in the group
    (null on the first `back` rows). It takes rows of weight 1.

    `sizes`, if the groups were counted before, is as in `large_groups`.
    """
    by = list(by)
    order_cols = [col(o) for o in order]
    sums, highest = dict(sums or {}), dict(highest or {})
    for c in by:
        df = df.where(F.col(c).isNotNull())
    large = large_groups(df, by, sizes=sizes)
    keys = by if large is None else by + ["_chunk"]
    d = df
    if large is not None:
        large = F.broadcast(large.withColumn("_large", F.lit(True)))
        d = df.withColumn("_group", group_hash(by)).join(large, "_group", "left")
        d = d.withColumn("_chunk", F.when(F.col("_large"), col(chunk))).drop("_group", "_large")
    # Rows that an earlier step left partitioned by group alone would satisfy the window below
    # as they are, and keep a large group in one task; this deals them out by chunk.
    if keys:
        d = d.repartition(*[F.col(k) for k in keys])
    if distinct_on is not None:
        d = d.dropDuplicates(keys + [distinct_on])

    w_local = Window.partitionBy(*keys).orderBy(*order_cols)
    w_cum = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_whole = Window.partitionBy(*keys)
    wt = F.lit(1).cast("long") if weight is None else col(weight)

    new = {pos: F.sum(wt).over(w_cum), total: F.sum(wt).over(w_whole)}
    new |= {f"{prev_prefix}{c}": F.lag(c).over(w_local) for c in carry}
    new |= {f"next_{c}": F.lead(c).over(w_local) for c in carry if following}
    new |= {name: F.sum(expr).over(w_cum) for name, expr in sums.items()}
    new |= {name: F.max(expr).over(w_cum) for name, expr in highest.items()}
    earlier = [F.lag(c, back).over(w_local).alias(f"back_{c}") for c in back_of]
    if large is None:
        return materialize(d.select("*", *[c.alias(name) for name, c in new.items()]).select("*", *earlier))
    ends = {"_first": F.lag(F.lit(True)).over(w_local).isNull(), "_last": F.lead(F.lit(True)).over(w_local).isNull()}
    rows = materialize(d.select("*", *[c.alias(name) for name, c in (new | ends).items()]).select("*", *earlier))

    # The running sums and maxima of a chunk's last row are those of the chunk.
    at = lambda end, c: F.max(F.when(F.col(end), F.struct(F.col(c).alias("v")))).alias(f"{end}_{c}")
    of_last = [F.max(F.when(F.col("_last"), F.col(c))).alias(f"_c_{c}") for c in [pos, *sums, *highest]]
    edges = rows.where((F.col("_first") | F.col("_last")) & F.col("_chunk").isNotNull())
    chunks = edges.groupBy(*keys).agg(*of_last, *[at(end, c) for end in ("_first", "_last") for c in carry])
    w_chunks = Window.partitionBy(*by).orderBy("_chunk")
    w_before = w_chunks.rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(f"_c_{c}").over(w_before), F.lit(0)).alias(f"_b_{c}") for c in [pos, *sums]]
    before += [F.max(f"_c_{c}").over(w_before).alias(f"_b_{c}") for c in highest]
    whole = F.sum(f"_c_{pos}").over(Window.partitionBy(*by)).alias("_whole")
    near = [F.lag(f"_last_{c}").over(w_chunks).alias(f"_p_{c}") for c in carry]
    near += [F.lead(f"_first_{c}").over(w_chunks).alias(f"_n_{c}") for c in carry if following]
    summary = chunks.select(*keys, *before, whole, *near)

    out = rows.join(F.broadcast(summary), on=keys, how="left")
    fixed = {c: F.col(c) + F.coalesce(f"_b_{c}", F.lit(0)) for c in [pos, *sums]}
    fixed |= {c: F.greatest(c, f"_b_{c}") for c in highest}
    fixed[total] = F.coalesce("_whole", total)
    for c in carry:
        fixed[f"{prev_prefix}{c}"] = F.when(F.col("_first"), F.col(f"_p_{c}.v")).otherwise(F.col(f"{prev_prefix}{c}"))
        if following:
            fixed[f"next_{c}"] = F.when(F.col("_last"), F.col(f"_n_{c}.v")).otherwise(F.col(f"next_{c}"))
    for c in back_of:
        fixed[f"back_{c}"] = F.col(f"back_{c}") + F.coalesce(f"_b_{c}", F.lit(0)) if c in sums else F.col(f"back_{c}")
    columns = [*[c for c in df.columns if c not in new], *[c.alias(name) for name, c in fixed.items()]]
    if not back_of:
        return out.select(*columns)
    # The first rows of a chunk look back to the last ones of earlier chunks.
    cut = F.col("_chunk").isNotNull()
    out = out.select(*columns, (cut & (F.col(pos) <= back)).alias("_head"), (cut & (F.col(total) - F.col(pos) < back)).alias("_tail"))
    tails = out.where("_tail").select(*by, (F.col(pos) + back).alias(pos), *[F.col(c).alias(f"back_{c}") for c in back_of])
    heads = out.where("_head").drop(*[f"back_{c}" for c in back_of]).join(tails, [*by, pos], "left")
    return out.where("not _head").unionByName(heads).drop("_head", "_tail")


def time_chunk(ts: str | Column, seconds: int = 60) -> Column:
    """Chunk key for scans in time order: the start of the `seconds`-wide bucket."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def value_chunk(value: str | Column, tie: str | Column | None = None, prefix: int = 2) -> Column:
    """Chunk key for scans in value order with an optional string tie-break.

    With a tie-break the key is (value, first characters of the tie-break), so many rows
    sharing one value still spread over many chunks.
    """
    from .expr import monotone_bucket

    if tie is None:
        return monotone_bucket(value)
    return F.struct(col(value).alias("v"), F.substring(col(tie), 1, prefix).alias("t"))


def auto_chunk_seconds(
    df: DataFrame,
    ts: str,
    target_rows: int = 500_000,
    hot_share: float = 1 / 3,
    min_seconds: int = 1,
    max_seconds: int = 86_400,
) -> int:
    """A time-chunk width that keeps even the busiest group's chunks near `target_rows`.

    Assumes one group may hold `hot_share` of all rows, spread over the table's time span.
    Costs one small aggregate (count, min and max of one column).
    """
    row = df.agg(F.count(ts).alias("n"), F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    if not row or not row["n"]:
        return max_seconds
    span = (row["hi"] - row["lo"]).total_seconds()
    width = span * target_rows / max(row["n"] * hot_share, 1.0)
    return int(min(max(width, min_seconds), max_seconds))
