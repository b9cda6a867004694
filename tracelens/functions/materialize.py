"""Cutting lineage at shared intermediate tables.

An intermediate table that feeds several branches of a job (gaps feeding quantiles, counts and
joins) would otherwise be recomputed, and its plan copied, in every branch. `materialize`
writes it once as Parquet in the session's shared folder. Each branch then reads only the
columns it needs, and a lost executor costs no recomputation from the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_dir


def materialize(df: DataFrame) -> DataFrame:
    """Writes `df` as Parquet in the shared folder and returns a DataFrame reading it back."""
    path = run_dir(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
