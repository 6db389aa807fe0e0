"""Timestamp helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


UTC_INSTANT = r"^[0-9]{4,6}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: str | Column) -> Column:
    """ISO-8601 UTC text (``2026-03-02T00:10:27.458018Z``) to a timestamp; null when it does not parse,
    such as an hour of 24 or more, a missing date or a missing ``Z``."""
    c = _col(text)
    return F.when(c.rlike(UTC_INSTANT), c.try_cast("timestamp"))


def epoch_second(ts: str | Column) -> Column:
    """Whole epoch seconds, fraction dropped."""
    return F.unix_seconds(_col(ts))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of whole epoch seconds: each side loses its fraction before the subtraction."""
    return epoch_second(later) - epoch_second(earlier)


def truncate_to(ts: str | Column, seconds: int) -> Column:
    """Start of the UTC-aligned interval of ``seconds`` holding ``ts`` (minute: 60, hour: 3600)."""
    return F.timestamp_seconds(F.floor(epoch_second(ts) / F.lit(seconds)) * F.lit(seconds))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_second(ts) / F.lit(86400)).cast("int"))
