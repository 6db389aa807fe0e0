"""Keeps the parsed access log in step with a folder of raw hourly log files.

The saved table has one folder for each load, and a list that says which load holds the lines of which file. A
run parses only files that are new or have changed, then saves a new list; a file that is gone leaves the list.
A run that dies leaves the old list in force."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quarry.plans.access_log import PARSED_TABLE_VERSION, parse_with_layout, write_parsed_access_log
from quarry.session import saved_path
from quarry.sources.files import list_files, materialize_once, path_below, read_log_files

FILE_LIST = StructType([
    StructField("log_file", StringType()),
    StructField("length", LongType()),
    StructField("modificationTime", TimestampType()),
    StructField("load", StringType()),
])
RAW_LINES = "log_file string, line_no bigint, line string"


def sync_log_folder(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Every line now in ``folder``, typed or, where ``layout`` is ``invalid``, as text. ``log_file`` is a file's
    path below the folder. The lines are saved under ``table``, by default in the work folder."""
    table = table or saved_path(spark, "tables", f"log_folder-{PARSED_TABLE_VERSION}", folder)
    save = lambda files: lambda target: files.write.parquet(target)
    known = materialize_once(spark, f"{table}/files", save(spark.createDataFrame([], FILE_LIST)), schema=FILE_LIST)
    found = list_files(spark, folder).withColumn("log_file", path_below(F.col("path"), folder))
    matched = found.join(known, ["log_file", "length", "modificationTime"], "left").select("path", *FILE_LIST.names)

    # Paths only; Spark's own listing of the folder has them on the driver as well.
    changed = [row.path for row in matched.where(F.col("load").isNull()).select("path").collect()]
    load = uuid.uuid4().hex
    if changed:
        raw = read_log_files(spark, changed).withColumn("log_file", path_below(F.col("log_file"), folder))
        write_parsed_access_log(raw, f"{table}/loads/load={load}")
    if changed or matched.count() != known.count():
        files = matched.withColumn("load", F.coalesce("load", F.lit(load))).select(*FILE_LIST.names)
        known = materialize_once(spark, f"{table}/files", save(files), refresh=True, schema=FILE_LIST)

    columns = parse_with_layout(spark.createDataFrame([], RAW_LINES)).schema
    schema = StructType([c for c in columns if c.name != "layout"] + [StructField("load", StringType()), columns["layout"]])
    if known.isEmpty():
        return spark.createDataFrame([], schema).drop("load")
    lines = spark.read.schema(schema).parquet(f"{table}/loads")
    return lines.join(known.select("log_file", "load"), ["log_file", "load"]).drop("load")


def log_file_report_of(lines: DataFrame) -> DataFrame:
    """What each file holds. Files without lines are left out."""
    invalid = F.col("layout") == "invalid"
    return lines.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~invalid).alias("valid_lines"),
        F.count_if(invalid).alias("invalid_lines"),
        F.min(F.when(invalid, F.col("line_no"))).alias("first_invalid_line"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.sum("sent_bytes").alias("sent_bytes"),
    )


def access_log_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Brings the saved table in step with ``folder`` and reports what each file holds."""
    return log_file_report_of(sync_log_folder(spark, folder))
