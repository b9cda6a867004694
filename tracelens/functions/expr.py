"""Scalar expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(end: str | Column, start: str | Column) -> Column:
    """end - start in seconds with microsecond precision (negative when end precedes start)."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(1_000_000.0)


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_micros(col(ts)) / F.lit(1_000_000.0)


def micros_to_timestamp(us: str | Column) -> Column:
    return F.timestamp_micros(col(us).cast("long"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, and null, are kept."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: str | Column) -> Column:
    """Keeps finite doubles; NaN and infinities become null."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def nonblank(c: str | Column) -> Column:
    """True for a non-null, non-empty string (compared as stored, no trimming)."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != F.lit(""), c)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is zero or null (never raises under ANSI mode)."""
    return F.try_divide(num, den)


def monotone_bucket(c: str | Column, bits: int = 10) -> Column:
    """A coarse integer key that never decreases as the value increases.

    Positive values map by binary exponent and the top `bits` bits of the mantissa, negative
    values mirror that, and zero sits between. Used to split one group's value range into many
    small window partitions without looking at the data first.
    """
    v = col(c).cast("double")
    a = F.abs(v)
    e = F.floor(F.log2(a))
    mant = F.floor((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(float(1 << bits)))
    mag = (e + F.lit(1100)) * F.lit(1 << bits) + mant
    return (
        F.when(v.isNull() | F.isnan(v), F.lit(None).cast("long"))
        .when(v > 0, (mag + F.lit(1)).cast("long"))
        .when(v < 0, (-mag - F.lit(1)).cast("long"))
        .otherwise(F.lit(0).cast("long"))
    )
