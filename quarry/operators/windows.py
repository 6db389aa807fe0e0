"""Window operators: previous value, running sums, group totals and gap-based sessionization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import epoch_second


def previous_value(df: DataFrame, keys: Sequence[str], order: str | Column, col: str, name: str) -> DataFrame:
    """Adds ``name``: the value of ``col`` on the previous row of the key, null on the first."""
    return df.withColumn(name, F.lag(col, 1).over(Window.partitionBy(*keys).orderBy(order)))


def running_sum(df: DataFrame, keys: Sequence[str], order: str | Column, col: str, name: str) -> DataFrame:
    """Adds ``name``: cumulative sum of ``col`` in ``order``; rows tied in ``order`` share a value."""
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(col).over(w))


def partition_total(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Adds ``name``: the total of ``col`` over the key, repeated on every row."""
    return df.withColumn(name, F.sum(col).over(Window.partitionBy(*keys)))


def session_bucket(ts: str | Column, gap_seconds: int = 1800, bucket_seconds: int = 300) -> Column:
    """Index of the time bucket of ``ts`` used by :func:`session_buckets`: whole epoch seconds divided
    by the bucket width, which is capped at the session gap."""
    width = min(bucket_seconds, gap_seconds)
    return F.floor(epoch_second(ts) / F.lit(width))


def session_buckets(
    hits: DataFrame,
    user: str = "client_ip",
    ts: str = "ts",
    gap_seconds: int = 1800,
    bucket_seconds: int = 300,
) -> DataFrame:
    """Gap-based sessions at the granularity of (user, time bucket).

    Rules: per user, hits are ordered by ``ts``; a hit's gap is its whole epoch second minus that of
    the previous hit (fractions dropped first). A hit opens a session when its gap is at least
    ``gap_seconds``; ``session_no`` counts the openings up to the hit, so the first session is 0.

    A bucket spans fewer than ``gap_seconds`` seconds (the width is capped at the gap), so no gap
    inside a bucket can open a session: every bucket lies in exactly one session, and only its first
    hit can open one, against the last hit of the user's previous bucket. The job is therefore one
    partial-aggregated ``groupBy(user, bucket)`` (first/last timestamp and hit count per bucket,
    combined map-side, so even a user with a third of all hits moves one row per bucket and task)
    and a window per user over those bucket rows, which number at most span / bucket width.

    Output per (user, ``_bucket``): ``first_ts``, ``last_ts``, ``hits``, ``first_sec``, ``last_sec``,
    ``prev_last_sec`` (last second of the user's previous bucket), ``session_no`` and ``gap_sum``
    (the bucket's share of the session's gap-sum: its hits' gaps added up, telescoped)."""
    b = hits.groupBy(user, session_bucket(ts, gap_seconds, bucket_seconds).alias("_bucket")).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("hits")
    )
    return number_bucket_sessions(b, user, gap_seconds)


def number_bucket_sessions(buckets: DataFrame, user: str = "client_ip", gap_seconds: int = 1800) -> DataFrame:
    """Session numbers and gap-sum shares for a (user, ``_bucket``) summary holding ``first_ts``,
    ``last_ts`` and ``hits`` (see :func:`session_buckets`); the window runs per user over bucket rows."""
    b = buckets.withColumn("first_sec", epoch_second("first_ts")).withColumn("last_sec", epoch_second("last_ts"))
    per_user = Window.partitionBy(user).orderBy("_bucket")
    b = b.withColumn("prev_last_sec", F.lag("last_sec", 1).over(per_user))
    opens = F.coalesce(((F.col("first_sec") - F.col("prev_last_sec")) >= F.lit(gap_seconds)).cast("int"), F.lit(0))
    b = b.withColumn(
        "session_no", F.sum(opens).over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint")
    )
    gap_sum = F.when(
        F.col("prev_last_sec").isNull(), F.when(F.col("hits") > 1, F.col("last_sec") - F.col("first_sec"))
    ).otherwise(F.col("last_sec") - F.col("prev_last_sec"))
    return b.withColumn("gap_sum", gap_sum.cast("bigint"))


def sessionize(
    hits: DataFrame,
    user: str = "client_ip",
    ts: str = "ts",
    gap_seconds: int = 1800,
    bucket_seconds: int = 60,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Adds ``gap_seconds``, ``session_no`` and ``session_id`` (``<user>_<session_no>``) to every hit,
    under the rules of :func:`session_buckets`. The gap is null on the user's first hit; among hits
    with equal ``ts`` the first in ``tiebreak`` order carries the gap from the earlier time and the
    rest get 0, and tied hits always share a session. ``(ts, *tiebreak)`` must identify a user's hit.

    A hit's previous hit lies in its own (user, bucket) or, for the first hit there, in the user's bucket
    before. Hits are therefore ordered within buckets only and meet the much smaller bucket summary on the
    same key. ``bucket_seconds`` bounds what one task sorts: the busiest user's hits of that many seconds."""
    buckets = session_buckets(hits, user, ts, gap_seconds, bucket_seconds).select(user, "_bucket", "prev_last_sec", "session_no")
    in_bucket = Window.partitionBy(user, "_bucket").orderBy(ts, *tiebreak)
    placed = hits.withColumn("_bucket", session_bucket(ts, gap_seconds, bucket_seconds)).withColumn("_sec", epoch_second(ts))
    out = placed.withColumn("_prev_sec", F.lag("_sec").over(in_bucket)).join(buckets, [user, "_bucket"])
    gap = F.col("_sec") - F.coalesce("_prev_sec", "prev_last_sec")
    out = out.withColumn("gap_seconds", gap.cast("bigint")).withColumn(
        "session_id", F.concat(F.col(user), F.lit("_"), F.col("session_no").cast("string"))
    )
    return out.drop("_bucket", "_sec", "_prev_sec", "prev_last_sec")
