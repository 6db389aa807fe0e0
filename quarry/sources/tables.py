"""Named Parquet tables inside a data folder (``<base_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table. Column pruning and filter pushdown reach the Parquet reader through Catalyst,
    so callers select and filter on the result instead of passing column lists here."""
    return spark.read.parquet(table_path(base_dir, name))
