"""Comparison of a Spark result with an expected pandas frame, with a float tolerance."""

from __future__ import annotations

from collections.abc import Callable

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

TABLES = ["invocations", "day_requests", "catalog_snapshots", "trace_files"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            x = df[c]
            if getattr(x.dt, "tz", None) is not None:
                x = x.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = x.astype("datetime64[us]").astype(str)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and v != v) else str(v))
        elif df[c].dtype.kind in "iub":
            df[c] = df[c].astype("float64")
    return df


def assert_frames_match(got: pd.DataFrame, exp: pd.DataFrame, rtol: float = 1e-7) -> None:
    """Same columns, same rows in any order; floats equal within rtol (NaN equals NaN)."""
    assert sorted(got.columns) == sorted(exp.columns), (list(got.columns), list(exp.columns))
    exp = exp[list(got.columns)]
    keys = [c for c in got.columns if got[c].dtype.kind != "f"]
    g, e = _norm(got), _norm(exp)
    assert len(g) == len(e), (len(g), len(e))
    floats = [c for c in got.columns if c not in keys]
    if keys or floats:
        # Floats take part in the row order rounded, so values equal within tolerance align.
        order = keys + [f"_sort_{c}" for c in floats]
        g = g.assign(**{f"_sort_{c}": g[c].astype("float64").round(6) for c in floats})
        e = e.assign(**{f"_sort_{c}": e[c].astype("float64").round(6) for c in floats})
        g = g.sort_values(order, na_position="first").drop(columns=order[len(keys):]).reset_index(drop=True)
        e = e.sort_values(order, na_position="first").drop(columns=order[len(keys):]).reset_index(drop=True)
    for c in g.columns:
        if g[c].dtype.kind == "f":
            ok = np.isclose(g[c].to_numpy(dtype="float64"), e[c].to_numpy(dtype="float64"), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            ok = ((g[c] == e[c]) | (g[c].isna() & e[c].isna())).to_numpy()
        assert ok.all(), f"column {c}: {g[~ok].head(3).to_dict('records')} vs {e[~ok].head(3).to_dict('records')}"


def plan_without_small_tables(df_of: Callable[[], DataFrame]) -> str:
    """The physical plan of `df_of()` where Spark takes no table for small unless told so, as with large ones."""
    spark = SparkSession.active()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df_of()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
