"""Aggregates beyond a plain ``groupBy().agg()``: row-wise folds, grids and one-pass counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def array_product(values: Column) -> Column:
    """Left-to-right product of an array as a double (so it may reach infinity); null when empty."""
    return F.when(
        F.size(values) > 0,
        F.aggregate(values, F.lit(1.0).cast("double"), lambda acc, x: acc * x.cast("double")),
    )


def array_ordered_difference(values: Column) -> Column:
    """First element minus the sum of the others, exactly (decimal), then as bigint; null when empty."""
    first = F.element_at(values, 1)
    total = F.aggregate(values, F.lit(0).cast("decimal(38,0)"), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, (first * 2 - total).cast("bigint"))


def complete_grid(df: DataFrame, row_key: str, column_key: str, name: str) -> DataFrame:
    """Row count for every pair of a distinct ``row_key`` value and a distinct non-null ``column_key``
    value, 0 for pairs that never occur together.

    The rows are counted once; the grid is then completed from that small result. The distinct
    ``column_key`` values are one array, as wide as the grid itself."""
    counts = df.groupBy(row_key, column_key).agg(F.count(F.lit(1)).alias("_n"))
    across = counts.agg(F.collect_set(column_key)).scalar()
    grid = counts.select(F.col(row_key).alias("_r")).distinct().select("_r", F.explode(across).alias("_c"))
    same = F.col("_r").eqNullSafe(F.col(row_key)) & (F.col("_c") == F.col(column_key))
    return grid.join(counts, same, "left").select(
        F.col("_c").alias(column_key), F.col("_r").alias(row_key), F.coalesce("_n", F.lit(0)).alias(name)
    )


def observe_counters(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attaches named aggregate ``metrics`` gathered while ``df`` is consumed by its next action.
    Read them from the returned ``Observation`` after that action."""
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def count_total_by_key(df: DataFrame, keys: Sequence[str], col: str, count_name: str, total_name: str) -> DataFrame:
    """Per key, the number of non-null ``col`` values and their sum, in one pass."""
    return df.groupBy(*keys).agg(F.count(col).alias(count_name), F.sum(col).alias(total_name))


def reduce_sum(df: DataFrame, col: str) -> DataFrame:
    """One-row 64-bit total of an integer column (null for empty input); partial sums per task."""
    return df.agg(F.sum(F.col(col).cast("bigint")).alias("total"))


def reduce_product(df: DataFrame, col: str) -> DataFrame:
    """One-row product as a double (null for empty input); partial products per task."""
    return df.agg(F.product(F.col(col).cast("double")).alias("product"))


def ordered_difference(df: DataFrame, col: str, order: str) -> DataFrame:
    """One row: the value that comes first in ``order`` minus all the others. Stated as
    ``2 * first - sum`` so it is associative and aggregates partially, unlike a chain of subtractions
    whose result would depend on how rows are split into tasks."""
    first = F.min_by(F.col(col), F.col(order)).cast("bigint")
    return df.agg((F.lit(2) * first - F.sum(F.col(col).cast("bigint"))).alias("difference"))
