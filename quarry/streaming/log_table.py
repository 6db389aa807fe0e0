"""A log table fed by a stream, whose small files are merged without readers noticing.

Each micro-batch writes a folder of its own. A list names the folders that make up the table, and readers see only these.
A new list is written after its folders are complete and takes force as a whole, so adding a batch or putting one merged
folder in the place of many is a single step. Whatever dies on the way leaves the old list in force and at most a
folder that no list names. One writer works on a table at a time: the stream, or a merge between its runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import utc_date
from quarry.plans.access_log import PARSED_COLUMNS, parse_access_log
from quarry.sources.files import materialize_once
from quarry.streaming.access_log_stream import RAW_SCHEMA, _start, raw_log_stream

# A folder holds the rows of all micro-batches from first_batch to last_batch.
FOLDERS = "folder string, first_batch bigint, last_batch bigint"


def listed_folders(spark: SparkSession, table: str) -> list[tuple[str, int, int]]:
    """The folders that make up the table now, in the order of their batches."""
    empty = spark.createDataFrame([], FOLDERS)
    listed = materialize_once(spark, f"{table}/list", lambda target: empty.write.parquet(target), schema=empty.schema)
    return sorted(map(tuple, listed.collect()), key=lambda f: f[1])


def _put_in_force(spark: SparkSession, table: str, folders: list[tuple[str, int, int]]) -> None:
    rows = spark.createDataFrame(folders, FOLDERS).coalesce(1)
    materialize_once(spark, f"{table}/list", lambda target: rows.write.parquet(target), refresh=True)


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    return _read_folders(spark, table, listed_folders(spark, table))


def _read_folders(spark: SparkSession, table: str, folders: list[tuple[str, int, int]]) -> DataFrame:
    schema = parse_access_log(spark.createDataFrame([], RAW_SCHEMA)).select(*PARSED_COLUMNS).schema
    paths = [f"{table}/{folder}" for folder, _, _ in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def append_log_batches(spark: SparkSession, source: str, table: str, files_a_batch: int) -> None:
    """Parses what has arrived in ``source`` since the last run and adds the valid lines of each micro-batch. A batch that comes
    again after a failure is known by its number, also when its rows have been merged."""

    def append(batch: DataFrame, batch_id: int) -> None:
        folders = listed_folders(spark, table)
        if not any(first <= batch_id <= last for _, first, last in folders):
            folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
            parse_access_log(batch).select(*PARSED_COLUMNS).write.parquet(f"{table}/{folder}")
            _put_in_force(spark, table, [*folders, (folder, batch_id, batch_id)])

    _start(raw_log_stream(spark, source, files_a_batch).writeStream.foreachBatch(append), f"{table}/checkpoint", None)


def merge_log_batches(spark: SparkSession, table: str) -> None:
    """Puts one folder, sorted by client and time, in the place of those of all batches since the last merge, so the work
    grows with what is new. Spark sizes its files (see ``spark.sql.adaptive.advisoryPartitionSizeInBytes``). The old folders
    stay for readers that have begun on them."""
    folders = listed_folders(spark, table)
    new = [f for f in folders if f[0].startswith("batch-")]
    if len(new) > 1:
        merged = f"merged-{uuid.uuid4().hex}"
        _read_folders(spark, table, new).orderBy("client_ip", "ts", "log_file", "line_no").write.parquet(f"{table}/{merged}")
        _put_in_force(spark, table, [*(f for f in folders if f not in new), (merged, new[0][1], new[-1][2])])


def stream_log_compaction(spark: SparkSession, source: str, table: str, files_a_batch: int = 1) -> DataFrame:
    """Adds what is new in the folder ``source`` to the table, merges its small files, and reports the hits of each UTC day."""
    append_log_batches(spark, source, table, files_a_batch)
    merge_log_batches(spark, table)
    days = read_log_table(spark, table).groupBy(utc_date("ts").alias("day"))
    return days.agg(F.count("*").alias("hits"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
