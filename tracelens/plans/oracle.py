"""Reference SQL for queries whose result plain SQL can state, used to test the Spark jobs.

Each query's SQL lives in plans/sql/<query>.sql and runs in DuckDB over the tables registered
as views under their own names (invocations, day_requests, catalog_snapshots, trace_files).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


# Queries whose result is, by definition, another query's result.
SAME_RESULT = {"model_stats_report": "top_models"}


def oracle_queries() -> dict[str, str]:
    sql = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    for name, same in SAME_RESULT.items():
        sql[name] = sql[same]
    return sql
