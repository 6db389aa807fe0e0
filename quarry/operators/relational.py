"""Set operations, ordering, numbering and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(df: DataFrame, other: DataFrame) -> DataFrame:
    """Concatenates by column name, keeping duplicates."""
    return df.unionByName(other)


def intersect_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    """Rows present in both, each once."""
    return df.intersect(other)


def subtract_rows(df: DataFrame, other: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Drops every row whose key (all columns by default) occurs in ``other``; surviving rows keep
    their duplicates. Keys compare null-safely. ``a a b b c`` minus ``b z`` is ``a a c``."""
    keys = list(on or df.columns)
    cond = reduce(lambda acc, k: acc & df[k].eqNullSafe(other[k]), keys[1:], df[keys[0]].eqNullSafe(other[keys[0]]))
    return df.join(other.select(*keys), cond, "left_anti")


def sample_with_replacement(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Poisson sample: each row appears k ~ Poisson(fraction) times. Repeatable for the same input
    layout and seed."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be a total order), numbered 1..k in ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of at most
    k rows per partition, so no full sort or single-task shuffle of the input happens."""
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds the 1-based place of each row in a total ``order``, without a single-partition window.

    The rows are range-partitioned and sorted; each row's index inside its sorted partition comes
    from ``monotonically_increasing_id`` (partition index in the upper bits), and the partition
    offsets come from a per-partition count whose running sum is taken over one row per partition.
    The numbered sort is checkpointed to the shared checkpoint folder first, so the counts and the
    rows read the same partitions and a lost executor cannot renumber anything."""
    sorted_df = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_rid", 33)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    # one row per partition of the sort: bounded by spark.sql.shuffle.partitions, safe to broadcast
    numbered = sorted_df.join(F.broadcast(offsets), "_part")
    numbered = numbered.withColumn(name, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("bigint"))
    # Sorting the integer position is the cheap way to hand back a globally ordered result: the
    # checkpointed scan does not carry its range partitioning into the plan.
    return numbered.drop("_rid", "_part", "_idx", "_offset").orderBy(name)


def sort_by_length(df: DataFrame, col: str, *tiebreak: Column) -> DataFrame:
    """Orders by the string's length in code points, then by ``tiebreak``."""
    return df.orderBy(F.length(col), *tiebreak)
