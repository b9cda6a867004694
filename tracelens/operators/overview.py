"""Overview of one trace: column profiles, numeric distributions, request counts by hour, date
or minute, the time span, and the top values of the categorical columns.

Columns are unpivoted into (column_name, value) rows so one aggregation covers every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import nan_to_null, seconds_between
from ..functions.stats import cumulative, quantiles, value_counts
from .clean import unique_requests
from .models import attach_model_name

PROFILE_COLUMNS = ["chute_id", "function_name", "user_id", "model_name"]
NUMERIC_COLUMNS = ["input_tokens", "output_tokens", "ttft", "duration"]


def _unpivot(df: DataFrame, columns: list[str], cast: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS {cast})" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")


def _for_each(columns: list[str], found: DataFrame, counts: list[str]) -> DataFrame:
    """One row per column name, also for those without rows in `found`; their counts are 0."""
    names = found.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return names.join(found, on="column_name", how="left").fillna(0, counts)


def column_profile(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per categorical column: rows, distinct non-null values (exact, case- and
    space-sensitive), nulls and distinct / rows."""
    named = attach_model_name(unique_requests(requests), catalog)
    long = _unpivot(named, PROFILE_COLUMNS, "STRING")
    out = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("value").alias("distinct"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    )
    return _for_each(PROFILE_COLUMNS, out, ["rows", "distinct", "nulls"]).select(
        "column_name",
        "rows",
        "distinct",
        "nulls",
        F.coalesce(F.try_divide(F.col("distinct"), F.col("rows")), F.lit(0.0)).cast("double").alias("ratio"),
    )


def _numeric_long(requests: DataFrame) -> DataFrame:
    d = unique_requests(requests).withColumn("duration", seconds_between("completed_at", "started_at"))
    d = d.withColumn("ttft", nan_to_null("ttft"))
    return _unpivot(d, NUMERIC_COLUMNS, "DOUBLE")


def numeric_summary(requests: DataFrame) -> DataFrame:
    """Per numeric column over its non-null values: count, mean, median, population std, min,
    max, P25 and P75 (linear interpolation). Statistics are null for an empty column."""
    long = _numeric_long(requests)
    moments = [
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    found = quantiles(long, ["column_name"], "value", {"median": 0.5, "p25": 0.25, "p75": 0.75}, extra=moments)
    return _for_each(NUMERIC_COLUMNS, found.withColumnRenamed("n", "count"), ["count"]).select(
        "column_name", "count", "mean", "median", "std", "min", "max", "p25", "p75"
    )


def numeric_ecdf(requests: DataFrame) -> DataFrame:
    """Per numeric column and distinct value: values at or below it and their share."""
    long = _numeric_long(requests)
    cum = cumulative(value_counts(long, ["column_name"], "value"), ["column_name"])
    return cum.select("column_name", "value", "n_le", (F.col("n_le") / F.col("samples")).alias("cdf"))


def requests_by_hour(requests: DataFrame) -> DataFrame:
    """Requests per UTC hour of day, pooled over days; empty hours are absent."""
    d = unique_requests(requests)
    return d.groupBy(F.hour("started_at").alias("hour")).agg(F.count(F.lit(1)).alias("requests"))


def trace_frames(invocations: DataFrame, day_requests: DataFrame) -> DataFrame:
    """Both traces as (trace, ts) rows: invocations once per request, day_requests every row."""
    a = unique_requests(invocations).select(F.lit("invocations").alias("trace"), F.col("started_at").alias("ts"))
    b = day_requests.select(F.lit("day_requests").alias("trace"), F.col("timestamp").alias("ts"))
    return a.unionByName(b)


def requests_by_day(invocations: DataFrame, day_requests: DataFrame) -> DataFrame:
    """Per trace: requests per UTC date, or per minute of the hour (0-59, pooled over hours)
    when the trace covers a single date. Empty buckets are absent."""
    t = trace_frames(invocations, day_requests).where(F.col("ts").isNotNull())
    fine = t.groupBy("trace", F.to_date("ts").alias("d"), F.minute("ts").alias("m")).agg(F.count(F.lit(1)).alias("n"))
    dates = F.size(F.collect_set("d").over(Window.partitionBy("trace")))
    fine = fine.withColumn("_multi", dates > 1)
    by_date = fine.where("_multi").groupBy("trace", "d").agg(F.sum("n").alias("requests")).select(
        "trace", F.lit("date").alias("unit"), F.date_format("d", "yyyy-MM-dd").alias("bucket"), "requests"
    )
    by_min = fine.where(~F.col("_multi")).groupBy("trace", "m").agg(F.sum("n").alias("requests")).select(
        "trace", F.lit("minute").alias("unit"), F.col("m").cast("string").alias("bucket"), "requests"
    )
    return by_date.unionByName(by_min).withColumn("requests", F.col("requests").cast("long"))


def trace_time_span(invocations: DataFrame, day_requests: DataFrame) -> DataFrame:
    """Per trace: first and last start, seconds between them and the request count."""
    t = trace_frames(invocations, day_requests)
    agg = t.groupBy("trace").agg(
        F.min("ts").alias("first_start"), F.max("ts").alias("last_start"), F.count(F.lit(1)).alias("requests")
    )
    return agg.select(
        "trace", "first_start", "last_start", seconds_between("last_start", "first_start").alias("span_seconds"), "requests"
    )


def top_categories(requests: DataFrame, catalog: DataFrame, top: int = 10) -> DataFrame:
    """Per column (function_name, model_name, user_id): the `top` most frequent non-null values
    (ties to the smaller value), an 'Other' row with the rest, and each row's share of the
    column's non-null rows. model_name is skipped when it has a single value."""
    named = attach_model_name(unique_requests(requests), catalog)
    long = _unpivot(named, ["function_name", "model_name", "user_id"], "STRING").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column_name").agg(
        F.sum("count").alias("_total"), F.count(F.lit(1)).alias("_values")
    ).where((F.col("column_name") != "model_name") | (F.col("_values") > 1))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    ranked = ranked.join(totals, on="column_name", how="inner")
    other = (
        ranked.groupBy("column_name", "_total", "_values")
        .agg(F.sum("count").alias("_top"))
        .where(F.col("_values") > top)
        .select(
            "column_name",
            F.lit(top + 1).alias("rank"),
            F.lit("Other").alias("value"),
            (F.col("_total") - F.col("_top")).alias("count"),
            "_total",
        )
    )
    rows = ranked.select("column_name", "rank", "value", "count", "_total").unionByName(other)
    return rows.select(
        "column_name",
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("count").cast("long").alias("count"),
        (F.col("count") / F.col("_total")).alias("share"),
    )
