"""Integers written in text lines: the grand total, and per-line product and ordered difference.

Per-line results fold the line's integer tokens with higher-order array functions inside the row,
so no explode or shuffle is needed; the grand total is a partial-aggregated sum of per-line sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import integer_texts, integer_tokens, non_integer_token_count
from quarry.operators.aggregates import array_ordered_difference, array_product
from quarry.sources.tables import read_table


def sum_numbers_in_text_of(lines: DataFrame) -> DataFrame:
    """Exact 64-bit total of all integer tokens, their number, and the number of other tokens."""
    ints = integer_tokens("line")
    per_line = lines.select(
        F.aggregate(ints, F.lit(0).cast("decimal(38,0)"), lambda acc, x: acc + x).alias("_sum"),
        F.size(ints).alias("_n"),
        non_integer_token_count("line").alias("_bad"),
    )
    return per_line.agg(
        F.sum("_sum").cast("bigint").alias("total"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("integers"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("bad_tokens"),
    )


def numbers_product_of(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", array_product(integer_texts("line")).alias("product"))


def numbers_ordered_difference_of(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", array_ordered_difference(integer_tokens("line")).alias("difference"))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "number_lines")


def sum_numbers_in_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return sum_numbers_in_text_of(_lines(spark, base_dir))


def numbers_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return numbers_product_of(_lines(spark, base_dir))


def numbers_ordered_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    return numbers_ordered_difference_of(_lines(spark, base_dir))


# Reference SQL (DuckDB dialect, tables as views).
_TOKENS_SQL = r"""
SELECT line_id, t.i AS pos, t.tok AS tok, regexp_full_match(t.tok, '[+-]?[0-9]+') AS is_int
FROM number_lines, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) WITH ORDINALITY AS t(tok, i)
"""
SUM_NUMBERS_IN_TEXT_SQL = f"""
SELECT CAST(sum(CASE WHEN is_int THEN CAST(tok AS HUGEINT) END) AS BIGINT) AS total,
       count(*) FILTER (WHERE is_int) AS integers, count(*) FILTER (WHERE NOT is_int) AS bad_tokens
FROM ({_TOKENS_SQL})
"""
NUMBERS_PRODUCT_SQL = r"""
SELECT line_id,
       CASE WHEN len(ints) = 0 THEN NULL ELSE list_reduce(list_transform(ints, lambda x: CAST(x AS DOUBLE)), lambda a, b: a * b) END AS product
FROM (SELECT line_id, list_filter(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+'), lambda x: regexp_full_match(x, '[+-]?[0-9]+')) AS ints
      FROM number_lines)
"""
NUMBERS_ORDERED_DIFFERENCE_SQL = r"""
SELECT line_id,
       CASE WHEN len(ints) = 0 THEN NULL
            ELSE CAST(CAST(ints[1] AS HUGEINT) - (list_sum(list_transform(ints, lambda x: CAST(x AS HUGEINT))) - CAST(ints[1] AS HUGEINT)) AS BIGINT) END AS difference
FROM (SELECT line_id, list_filter(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+'), lambda x: regexp_full_match(x, '[+-]?[0-9]+')) AS ints
      FROM number_lines)
"""
