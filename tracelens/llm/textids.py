"""Ids as text that is never null.

pandas turns integers beside nulls into floating-point numbers, which garbles large ids. Operators
that group or carry ids in Python tasks send them as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_text(column: str) -> Column:
    """An id as text; a null id is the empty text."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def id_value(column: str, kind: str) -> Column:
    """The id, of type `kind`, that `id_text` turned into text."""
    return F.when(F.col(column) != "", F.expr(f"substring(`{column}`, 2)")).cast(kind)
