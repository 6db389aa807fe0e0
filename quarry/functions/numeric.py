"""Numeric column helpers: histogram buckets, 32-bit float comparison, flags, plain decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_truncate(c: str | Column, width: int) -> Column:
    """Bucket by truncating ``c / width`` toward zero, then scaling back (35000 -> 20000 for 20000)."""
    return (_col(c) / F.lit(width)).cast("int") * F.lit(width)


def bucket_nearest(c: str | Column, width: int) -> Column:
    """Nearest bucket with halves going toward +infinity: ``floor(c / width + 0.5) * width``."""
    return (F.floor(_col(c) / F.lit(width) + F.lit(0.5)) * F.lit(width)).cast("bigint")


def as_float32(c: str | Column) -> Column:
    """The value rounded to the nearest 32-bit float, as the comparison of single-precision code sees it."""
    return _col(c).cast("float")


def threshold_flag(c: str | Column, limit: float) -> Column:
    """1 at or above ``limit``; 0 below it and for null."""
    return F.when(_col(c) >= F.lit(limit), F.lit(1)).otherwise(F.lit(0))


def plain_double_text(c: str | Column) -> Column:
    """A double as plain decimal text with at least one digit after the point (145000.0, 44.5), never
    in exponent form; null stays null."""
    x = _col(c)
    shortest = x.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(shortest.try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    # From 1e19 on all of a double's digits lie before the point: write them out and fill up with zeros.
    digits = F.regexp_replace(F.regexp_extract(shortest, "^-?([0-9.]+)E", 1), "[.]", "")
    places = F.regexp_extract(shortest, "E([0-9]+)$", 1).try_cast("int") + 1
    large = F.concat(F.when(x < 0, "-").otherwise(""), F.rpad(digits, places, "0"), F.lit(".0"))
    written = F.when(F.abs(x) >= 1e19, large).otherwise(expanded)
    return F.when(shortest.contains("E"), written).otherwise(shortest)
