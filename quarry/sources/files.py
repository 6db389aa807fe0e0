"""Text, delimited and Parquet files, plus build-once saved tables.

All readers take a declared schema where the layout is known: schema inference costs an extra pass
over the data and guesses differently from file to file.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, blank lines included, in a single ``value`` column."""
    return spark.read.text(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, length, modificationTime)`` of every file under ``path`` that isn't empty; the files are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "length", "modificationTime")


def path_below(path: Column, folder: str) -> Column:
    """A file's path without that of the ``folder`` it lies in."""
    top = re.sub("^file:/+", "/", folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder)).rstrip("/") + "/"
    return F.substring(path, F.instr(path, top) + F.lit(len(top)), F.length(path))


def read_log_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw log text files, also in subfolders, as ``(log_file, line_no, line)``, the layout the log jobs read.

    A large file is read by several tasks, each of which numbers the lines of its block. The text is read once and dealt
    out by block; the lines of every block are then counted, so ``line_no`` is the exact 1-based number within the file.
    A final line end adds no empty last line, a CR before a line end is dropped, and an empty file has no lines."""
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    lines = text.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    ).repartition("_path", "_block")
    # Counting the lines themselves keeps them in the shuffle, so that Spark uses the same one for counting and numbering
    blocks = lines.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count("line").alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    # Spark gives the path with %20 for a space; a plus sign is itself
    file = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    shifts = blocks.select("_path", "_block", file.alias("log_file"), (before + 1 - F.col("_first")).alias("_shift"))
    numbered = lines.join(shifts, ["_path", "_block"])
    return numbered.select("log_file", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Positional comma-separated fields; commas inside double quotes do not split, doubled quotes
    escape a quote. Empty fields read as null."""
    return spark.read.csv(path, schema=schema, quote='"', escape='"', header=False, mode="PERMISSIVE")


def read_typed_csv(spark: SparkSession, path: str, schema: str, header: bool) -> DataFrame:
    """Quoted CSV whose text fields may hold commas, doubled quotes and line breaks, with a last column
    ``malformed_text``: the whole text of a record with a wrong number of fields or a field that isn't of its
    column's type, null for a good one. Line breaks inside fields keep a file from being split, so each
    file is streamed by one task; large tables should come as several files. Save the result before selecting
    columns from it, as unread columns aren't checked."""
    reader = spark.read.schema(f"{schema}, malformed_text string").option("columnNameOfCorruptRecord", "malformed_text")
    return reader.csv(path, header=header, quote='"', escape='"', multiLine=True, lineSep="\n", mode="PERMISSIVE")


def read_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str) -> DataFrame:
    """Fields split on ``sep`` with no quoting at all (quote characters stay in the data)."""
    return spark.read.csv(path, schema=schema, sep=sep, quote="", header=False, mode="PERMISSIVE")


def read_header_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Column names from the header line; all strings unless ``infer`` asks for an extra typing pass."""
    return spark.read.csv(path, header=True, inferSchema=infer, quote='"', escape='"')


def literal_table(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """Small table from literal rows, such as a hand-written dimension."""
    return spark.createDataFrame(list(rows), schema)


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """One text line per row; fails if ``path`` already exists. Rows keep the DataFrame's order, so an
    ordered DataFrame yields part files whose concatenation is in order."""
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_single_file(df: DataFrame, line: Column, path: str) -> None:
    """Like :func:`write_lines` but into one part file; only for results known to be small."""
    df.select(line.alias("value")).coalesce(1).write.mode("errorifexists").text(path)


def append_sorted_parquet(df: DataFrame, by: Sequence[str | Column], path: str) -> None:
    """Globally sort (range partitioning, so a hot key spreads over several tasks) and append."""
    df.orderBy(*by).write.mode("append").parquet(path)


def input_stamp(spark: SparkSession, path: str) -> str:
    """Changes whenever a file under ``path`` is added, removed or replaced. Looks at names, sizes and times of the
    files, as listed by their file system; this takes one call per folder and no Spark job."""
    jvm, start = spark._jvm, spark._jvm.org.apache.hadoop.fs.Path(path)
    system = start.getFileSystem(spark._jsc.hadoopConfiguration())
    folders, found = [start], []
    while folders:
        listed = jvm.org.apache.commons.lang3.ArrayUtils.toString(system.listStatus(folders.pop()))
        found += FILE_STATUS.findall(listed)
        folders += [jvm.org.apache.hadoop.fs.Path(folder) for folder in FOLDER_STATUS.findall(listed)]
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:16]


# How a listing describes a file (path, size, time) and a folder (path).
FILE_STATUS = re.compile(r"path=((?:(?!; isDirectory=).)+); isDirectory=false; length=(\d+);.*?modification_time=(\d+)")
FOLDER_STATUS = re.compile(r"path=((?:(?!; isDirectory=).)+); isDirectory=true;")


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file and not a folder, in any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile()


def materialize_once(
    spark: SparkSession,
    path: str,
    build: Callable[[str], None],
    refresh: bool = False,
    schema: StructType | None = None,
) -> DataFrame:
    """The Parquet table saved at ``path``, built by ``build(folder)`` when there is none yet (or
    again when ``refresh`` is set). With a declared ``schema``, a build without rows is an empty table. Put an :func:`input_stamp` into ``path`` where the input may change.

    Layout: ``path/versions/<id>/`` holds each build and ``path/pointers/<stamp>-<id>/`` one line
    naming it, written only after the build succeeded; the newest complete pointer wins. A run that
    dies half-way leaves no complete pointer, so the next run builds a fresh version beside the
    abandoned one, and nothing is ever deleted. A pointer that names a version which cannot be read
    raises, because rebuilding would hide the fault."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(saved_version(spark, path, build, refresh))


def saved_version(spark: SparkSession, path: str, build: Callable[[str], None], refresh: bool = False) -> str:
    """The folder of the table that :func:`materialize_once` reads, built if need be."""
    root = path.rstrip("/")
    memo_key = (spark.sparkContext.applicationId, root)
    if not refresh and memo_key in _RESOLVED:
        return f"{root}/versions/{_RESOLVED[memo_key]}"
    version = None if refresh else _newest_version(spark, root)
    if version is None:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"{stamp}-{uuid.uuid4().hex[:12]}"
        build(f"{root}/versions/{version}")
        pointer = spark.createDataFrame([(version,)], "value string").coalesce(1)
        pointer.write.mode("errorifexists").text(f"{root}/pointers/{version}")
    _RESOLVED[memo_key] = version
    return f"{root}/versions/{version}"


# Saved tables already resolved by this application: later reads skip the pointer lookup. A refresh replaces the entry; other applications always read the pointers.
_RESOLVED: dict[tuple[str, str], str] = {}


def _newest_version(spark: SparkSession, root: str) -> str | None:
    """The version named by the newest complete pointer under ``root``; None when there is none."""
    try:
        pointers = spark.read.option("recursiveFileLookup", "true").text(f"{root}/pointers")
        names = [r.value for r in pointers.collect()]
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return max(names) if names else None
