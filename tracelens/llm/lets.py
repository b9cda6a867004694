"""Binding a value inside a Spark expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, with `value` computed once per row.

    An expression that a lambda over an array refers to is otherwise evaluated anew for every
    element, which makes work on one text grow with the square of its length.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
