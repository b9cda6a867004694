"""Joins against small dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is copied to every task instead of shuffling the fact table.
BROADCAST_ROW_LIMIT = 2_000_000

# Dimension plans already measured small enough, per Spark application: a plan's semantic
# hash and the limit it was checked against.
_SMALL: set[tuple[str, int, int]] = set()


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when `dim` has at most `max_rows` rows.

    Counts at most max_rows + 1 rows. A plan found small is remembered for the application, so
    jobs that rebuild the same dimension (the catalog of one folder) measure it once.
    """
    key = (dim.sparkSession.sparkContext.applicationId, dim.semanticHash(), max_rows)
    if key in _SMALL:
        return True
    small = dim.limit(max_rows + 1).count() <= max_rows
    if small:
        _SMALL.add(key)
    return small


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Joins a fact table to a dimension, broadcasting the dimension only after checking its size.

    Under `max_rows` the dimension is broadcast and the fact table is not shuffled; above it the
    join falls back to a shuffle join, where adaptive execution can still split skewed keys.
    """
    return fact.join(F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim, on=list(on), how=how)
