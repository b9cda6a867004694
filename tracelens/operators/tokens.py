"""Token-length distributions per model: input and output ECDFs, the output-to-input ratio and
the correlation between input and output lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grouping import by_any_column
from ..functions.stats import correlation, ecdf
from .clean import unique_requests


def token_rows(requests: DataFrame) -> DataFrame:
    """One row per request with both token counts present (0 and -1 count as present)."""
    return (
        unique_requests(requests)
        .where(F.col("input_tokens").isNotNull() & F.col("output_tokens").isNotNull())
        .select("chute_id", "input_tokens", "output_tokens")
    )


@by_any_column
def token_ecdf(requests: DataFrame) -> DataFrame:
    """Per model and side (input, output): frequency and ECDF of token counts."""
    rows = token_rows(requests)
    long = rows.selectExpr("chute_id", "stack(2, 'input', input_tokens, 'output', output_tokens) AS (side, value)")
    e = ecdf(long, ["chute_id", "side"], "value")
    return e.select("chute_id", "side", F.col("value").cast("long").alias("value"), "n", "cdf", "samples")


@by_any_column
def token_ratio_ecdf(requests: DataFrame) -> DataFrame:
    """Per model: ECDF of output / input tokens over requests with input > 0 (unrounded)."""
    rows = token_rows(requests).where(F.col("input_tokens") > 0)
    ratio = rows.select("chute_id", (F.col("output_tokens") / F.col("input_tokens")).alias("ratio"))
    return ecdf(ratio, ["chute_id"], "ratio", name="ratio").select("chute_id", "ratio", "n", "cdf", "samples")


@by_any_column
def io_length_correlation(requests: DataFrame) -> DataFrame:
    """Per model: Pearson and Spearman correlation of input against output tokens."""
    rows = token_rows(requests).select(
        "chute_id", F.col("input_tokens").cast("double").alias("x"), F.col("output_tokens").cast("double").alias("y")
    )
    return correlation(rows, ["chute_id"], "x", "y").select("chute_id", "n", "pearson", "spearman")
