"""Distribution statistics over groups: counts by value, ECDFs, exact quantiles, box statistics,
histograms and correlations.

Distributions start from counts by (group, value), which Spark aggregates partially on the map
side, so later steps see distinct values rather than rows. Positions in sorted order come from
`sequenced`, which splits a large group over many tasks. Quantiles interpolate linearly at
position (n - 1) * q, the convention of NumPy's default method.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .expr import col, monotone_bucket
from .joins import join_dimension
from .materialize import materialize
from .sequence import group_hash, large_groups, sequenced


# Values that are collected per group for its quantiles; of larger groups, only those near the quantiles are moved.
FEW_VALUES = 20_000
# Ranges per doubling of a value (as a power of 2) in which the values of larger groups are counted.
RANGE_BITS = 5


def value_counts(df: DataFrame, by: Sequence[str], value: str | Column, name: str = "value") -> DataFrame:
    """One row per (group, non-null value) with `n`, the rows holding it."""
    v = col(value)
    return df.where(v.isNotNull()).groupBy(*by, v.alias(name)).agg(F.count(F.lit(1)).alias("n"))


def chunk_bits(rows: int, target_rows: int = 1_000_000, hot_share: float = 1 / 3) -> int:
    """How finely to cut values into chunks (see `monotone_bucket`) so that a chunk stays near `target_rows`
    even if one group holds `hot_share` of all rows, with values of one order of magnitude."""
    return max(math.ceil(math.log2(max(rows * hot_share / target_rows, 1))), 0)


def cumulative(counts: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Adds `n_le` (rows at or below the value in its group) and `samples` (group total). The counts are
    stored first; their number decides how many chunks the values are put in order in."""
    counts = materialize(counts)
    chunk = monotone_bucket(value, chunk_bits(counts.count()))
    return sequenced(counts, by, [value], chunk, weight="n", pos="n_le", total="samples")


def ecdf(df: DataFrame, by: Sequence[str], value: str | Column, name: str = "value") -> DataFrame:
    """Frequency and ECDF per group: `name`, n, n_le, samples, cdf = n_le / samples."""
    counts = value_counts(df, by, value, name)
    return cumulative(counts, by, name).withColumn("cdf", F.col("n_le") / F.col("samples"))


def _at(position: Column) -> Column:
    """Aggregate over `cumulative` rows: the value at a 0-based position of the sorted group."""
    return F.max(F.when((F.col("n_le") - F.col("n") <= position) & (position < F.col("n_le")), F.col("value")))


def _quantiles_of(counts: DataFrame, by: Sequence[str], qs: Mapping[str, float], *more: Column) -> DataFrame:
    """Linear-interpolation quantiles per group of `cumulative` rows, with `n`, the group's rows."""
    last = F.col("samples") - 1
    sides = [_at(side(last * F.lit(float(q)))).alias(f"_{i}_{k}") for i, q in enumerate(qs.values()) for k, side in enumerate((F.floor, F.ceil))]
    found = counts.groupBy(*by).agg(F.max("samples").alias("n"), *sides, *more)
    share = lambda q: (F.col("n") - 1) * F.lit(float(q)) - F.floor((F.col("n") - 1) * F.lit(float(q)))
    between = [
        (F.col(f"_{i}_0") + (F.col(f"_{i}_1") - F.col(f"_{i}_0")) * share(q)).alias(name) for i, (name, q) in enumerate(qs.items())
    ]
    return found.select(*by, "n", *between, *[c for c in found.columns[len(by) + 1 + len(sides) :]])


def _values(df: DataFrame, by: Sequence[str], value: str | Column, stored: bool = False) -> DataFrame:
    """The groups' non-null values as a table of `by` and `value`, which is stored unless `df` is."""
    known = [F.col(c).isNotNull() for c in by]
    values = df.where(reduce(Column.__and__, known, col(value).isNotNull())).select(*by, col(value).cast("double").alias("value"))
    return values if stored else materialize(values)


def _quantiles_of_large(values: DataFrame, by: Sequence[str], qs: Mapping[str, float], lower_median: str | None) -> DataFrame:
    """Quantiles of groups with many values. Counts per range of values show in which ranges the
    quantiles lie, and only the values of those are moved and put in order."""
    samples, last = F.col("samples"), F.col("samples") - 1
    places = [side(last * F.lit(float(q))) for q in qs.values() for side in (F.floor, F.ceil)] + [F.ceil(samples / 2) - 1]
    ranges = values.groupBy(*by, monotone_bucket("value", RANGE_BITS).alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by)
    below = F.coalesce(F.sum("_n").over(w.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("*", below.alias("_below"), F.sum("_n").over(w).alias("samples"))
    holds = reduce(Column.__or__, [(F.col("_below") <= p) & (p < F.col("_below") + F.col("_n")) for p in places])
    wanted = materialize(ranges.where(holds).select(*by, "_range", "_below", samples.alias("_samples")))
    near = values.withColumn("_range", monotone_bucket("value", RANGE_BITS)).join(F.broadcast(wanted), [*by, "_range"])
    keys = [*by, "_range", "_below", "_samples"]
    counts = cumulative(value_counts(near, keys, "value"), keys)
    counts = counts.select(*by, "value", "n", (F.col("_below") + F.col("n_le")).alias("n_le"), F.col("_samples").alias("samples"))
    return _quantiles_of(counts, by, qs, *([_at(F.ceil(samples / 2) - 1).alias(lower_median)] if lower_median else []))


def _quantiles(
    values: DataFrame,
    by: Sequence[str],
    qs: Mapping[str, float],
    lower_median: str | None,
    extra: Sequence[Column],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """`quantiles` over a `_values` table."""
    large = large_groups(values, by, FEW_VALUES, sizes)
    small = values if large is None else values.join(F.broadcast(large), group_hash(by) == F.col("_group"), "left_anti")
    out = small.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.collect_list("value").alias("_all"), *extra)
    out = out.withColumn("_all", F.sort_array("_all"))
    at = lambda position: F.get("_all", position.cast("int"))
    last = F.col("n") - 1
    found = []
    for name, q in qs.items():
        place = last * F.lit(float(q))
        found.append((at(F.floor(place)) + (at(F.ceil(place)) - at(F.floor(place))) * (place - F.floor(place))).alias(name))
    if lower_median:
        found.append(at(F.ceil(F.col("n") / 2) - 1).alias(lower_median))
    out = out.select(*by, "n", *found, *out.columns[len(by) + 2 :])
    if large is not None:
        rest = values.join(F.broadcast(large), group_hash(by) == F.col("_group"), "left_semi")
        more = _quantiles_of_large(rest, by, qs, lower_median)
        out = out.unionByName(more.join(rest.groupBy(*by).agg(*extra), on=by) if extra else more)
    return materialize(out)


def quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str | Column,
    qs: Mapping[str, float],
    lower_median: str | None = None,
    extra: Sequence[Column] = (),
    stored: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Exact linear-interpolation quantiles of `value` per group, with `n` (non-null rows).

    The values are stored once, unless `stored` says that `df` is cheap to read again. Groups of up to
    FEW_VALUES are aggregated as they are; of larger ones only the values near the quantiles are put in
    order, so no task holds a large group and few rows are shuffled.

    `lower_median` names an extra column: the smallest value whose running count reaches half the
    rows. `extra` are further aggregates over the non-null values, named `value` (for example
    `F.avg("value").alias("mean")`). The result, one row per group, is stored. Groups with a null in `by`
    are left out. `sizes`, if the groups were counted before, is as in `large_groups`.
    """
    return _quantiles(_values(df, list(by), value, stored), list(by), qs, lower_median, extra, sizes)


def box_stats(
    df: DataFrame,
    by: Sequence[str],
    value: str | Column,
    fences: str = "p10p90",
) -> DataFrame:
    """Box statistics per group: n, mean, q1, median, q3 (and p10, p90), whiskers and outliers.

    fences 'p10p90': whisker_lo = min(q1, smallest value >= p10), whisker_hi = max(q3, largest
    value <= p90). fences 'tukey': the same with q1 - 1.5 IQR and q3 + 1.5 IQR. A whisker is
    the most extreme observation inside its fence and never falls inside the box; n_outliers
    counts values outside the whiskers, which are exactly the values outside the fences.
    """
    by = list(by)
    qs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    if fences == "p10p90":
        qs = {**qs, "p10": 0.10, "p90": 0.90}
        lo_f, hi_f = F.col("p10"), F.col("p90")
    elif fences == "tukey":
        iqr = F.col("q3") - F.col("q1")
        lo_f, hi_f = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    else:
        raise ValueError(f"unknown fences {fences!r}")
    x = F.col("value")
    values = _values(df, by, value)
    stats = _quantiles(values, by, qs, None, [F.avg("value").alias("mean")])
    kept = ["mean", *qs]
    limits = stats.select(*by, lo_f.alias("_lo_f"), hi_f.alias("_hi_f"))
    inside = join_dimension(values, limits, by, how="inner").groupBy(*by).agg(
        F.min(F.when(x >= F.col("_lo_f"), x)).alias("_lo_w"),
        F.max(F.when(x <= F.col("_hi_f"), x)).alias("_hi_w"),
        F.count_if((x < F.col("_lo_f")) | (x > F.col("_hi_f"))).alias("n_outliers"),
    )
    out = stats.join(inside, on=by)
    out = out.withColumn("whisker_lo", F.least("q1", "_lo_w")).withColumn("whisker_hi", F.greatest("q3", "_hi_w"))
    return out.select(*by, "n", *kept, "whisker_lo", "whisker_hi", "n_outliers")


def average_ranks(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Adds `rank_<c>` for each column: the 1-based average rank of its value within the group (ties share
    the mean). One scan ranks the values of all columns; equal values are counted before it."""
    by = list(by)
    long = df.select(*by, F.explode(F.array(*[F.struct(F.lit(i).alias("_of"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)])).alias("_v"))
    counts = value_counts(long.select(*by, "_v.*"), [*by, "_of"], "value")
    ranks = cumulative(counts, [*by, "_of"]).select(*by, "_of", "value", (F.col("n_le") - (F.col("n") - 1) / 2.0).alias("rank"))
    for i, c in enumerate(columns):
        of = ranks.where(F.col("_of") == i).select(*by, F.col("value").alias(c), F.col("rank").alias(f"rank_{c}"))
        df = df.join(of, on=[*by, c], how="inner")
    return df


def pearson_columns(x: str, y: str, n_min: int = 3) -> Column:
    """Pearson correlation aggregate, null (never an error) for constant sides or few pairs."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    # greatest/least skip nulls, so clamp only a defined correlation.
    return F.when((F.count(F.lit(1)) >= n_min) & r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def correlation(
    df: DataFrame, by: Sequence[str], x: str, y: str, spearman_p: bool = False, extra: Sequence[Column] = ()
) -> DataFrame:
    """Pearson and Spearman (Pearson of average ranks) per group, with n and the aggregates `extra` of x and y."""
    ranked = average_ranks(df.select(*by, F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y)), by, [x, y])
    out = ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        pearson_columns(x, y).alias("pearson"),
        pearson_columns(f"rank_{x}", f"rank_{y}").alias("spearman"),
        *extra,
    )
    if spearman_p:
        from .tdist import two_sided_p

        n = F.col("n")
        r = F.col("spearman")
        t = F.when(F.abs(r) >= 1.0, F.lit(float("inf"))).otherwise(
            r * F.sqrt(F.try_divide(n - F.lit(2), F.lit(1.0) - r * r))
        )
        out = out.withColumn("spearman_p", F.when(r.isNotNull(), two_sided_p(t, n - F.lit(2))))
    return out


def histogram(df: DataFrame, value: str | Column, bins: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins over [min, max] per group, the last bin closed; empty bins included.

    A constant column is widened by 0.5 on each side. Rows: *by, bin, lo, hi, n.
    """
    v = col(value)
    if not by:
        grid = histogram(df.withColumn("_all", F.lit(1)), value, bins, ["_all"])
        return grid.drop("_all")
    base = df.where(v.isNotNull()).select(*by, v.cast("double").alias("_v"))
    rng = base.groupBy(*by).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
    rng = rng.withColumn("_lo", F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))).withColumn(
        "_hi", F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = (
        join_dimension(base, rng.select(*by, "_lo", "_hi"), by, how="inner")
        .withColumn("bin", bin_index(F.col("_v"), F.col("_lo"), F.col("_hi"), bins))
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = rng.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.withColumn("lo", F.col("_lo") + width * F.col("bin")).withColumn(
        "hi", F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(F.col("_lo") + width * (F.col("bin") + 1))
    )
    return (
        grid.join(binned, on=[*by, "bin"], how="left")
        .select(*by, F.col("bin").cast("int").alias("bin"), "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """NumPy-style bin of v in [lo, hi] with `bins` equal bins; the maximum falls in the last."""
    raw = F.floor((v - lo) / (hi - lo) * F.lit(float(bins)))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")
