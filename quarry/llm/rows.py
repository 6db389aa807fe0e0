"""Numbers that tell the rows of a saved table apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_BITS = 40  # of a row's number; the rest counts files


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_saved_rows(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a bigint column ``name`` that differs between rows and is the same at every reading.

    ``docs`` must be read from files that keep row positions, such as Parquet. A row is known by its file and its place there, so
    its number doesn't depend on how Spark splits the files among tasks, which changes with the machines at hand.
    The list of files, which Spark's driver has anyway, is sent to every task; finding it reads no column."""
    path, number = free_name(docs, "_path"), free_name(docs, "_file")
    paths = sorted(r.file_path for r in docs.select("_metadata.file_path").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), f"{number} bigint, {path} string")
    placed = docs.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(name))
    numbered = placed.join(F.broadcast(files), path).withColumn(name, F.shiftleft(number, ROW_BITS) + F.col(name))
    return numbered.select(*docs.columns, name)
