"""Code-to-value lookups against a dimension table: last-wins maps, exact, shortest-prefix and
starts-with matching. Spark broadcasts the dimension when its measured size allows that."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import prefixes, prefixes_before_spaces


def lookup_table(dim: DataFrame, key: str, value: str, order: str, empty_for_null: bool = True) -> DataFrame:
    """One ``(key, value)`` row per distinct key, the value of the row with the greatest ``order``
    winning (the last line of a file when ``order`` is the line number). A null value becomes ``''``
    so that a present key is never mistaken for a miss."""
    v = F.coalesce(F.col(value), F.lit("")) if empty_for_null else F.col(value)
    return dim.groupBy(key).agg(F.max_by(v, F.col(order)).alias(value))


def exact_lookup(
    df: DataFrame, code: Column, lookup: DataFrame, key: str, value: str, default: str = "Unknown", name: str = "value"
) -> DataFrame:
    """Adds ``name``: ``lookup.value`` where ``code`` equals ``lookup.key`` exactly, else ``default``.
    ``lookup`` must hold one row per key (see :func:`lookup_table`)."""
    dim = lookup.select(F.col(key).alias("_key"), F.col(value).alias("_value"))
    joined = df.withColumn("_code", code).join(dim, F.col("_code") == F.col("_key"), "left")
    return joined.withColumn(name, F.coalesce(F.col("_value"), F.lit(default))).drop("_code", "_key", "_value")


def shortest_prefix_lookup(
    df: DataFrame,
    row_id: str,
    code: Column,
    lookup: DataFrame,
    key: str,
    value: str,
    default: str = "Unknown",
    name: str = "value",
) -> DataFrame:
    """Adds ``name``: the value of the shortest prefix of ``code`` that is a key of ``lookup``, or
    ``default`` when none is. ``row_id`` must identify rows of ``df``.

    Each row's prefixes are exploded and equi-joined to the keys, so the work per row is
    the length of its code; the best match per row is the minimum (prefix length, value) struct."""
    dim = lookup.select(F.col(key).alias("_key"), F.col(value).alias("_value"))
    exploded = df.select(row_id, F.posexplode_outer(prefixes(code)).alias("_pos", "_prefix"))
    matched = exploded.join(dim, F.col("_prefix") == F.col("_key"), "left")
    best = matched.groupBy(row_id).agg(
        F.min(F.when(F.col("_key").isNotNull(), F.struct(F.col("_pos"), F.col("_value")))).alias("_best")
    )
    out = df.join(best, row_id, "left")
    return out.withColumn(name, F.coalesce(F.col("_best._value"), F.lit(default))).drop("_best")


def starts_with_matches(df: DataFrame, code: Column, dim: DataFrame, key: str) -> DataFrame:
    """Inner join of ``df`` with every ``dim`` row whose ``key`` is followed by a space at the start
    of ``code`` (repeated keys give repeated rows).

    A key ``k`` matches exactly when ``k`` is the text before one of the spaces of ``code``, so the
    condition becomes an equi-join on those candidate texts (one per space in the code) instead of a
    nested-loop theta join."""
    candidates = df.withColumn("_candidate", F.explode(prefixes_before_spaces(code)))
    return candidates.join(dim, F.col("_candidate") == dim[key], "inner").drop("_candidate")
