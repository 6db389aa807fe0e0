"""The access log read as a stream.

* :func:`stream_access_log_ingest` parses each micro-batch and appends valid rows and quarantined
  lines to one Parquet table (partitioned by ``layout``) through the file sink, whose commit log
  makes the output exactly-once across restarts. Parsing is stateless, so late lines are accepted
  whenever they arrive.
* :func:`stream_hits_per_minute`, :func:`stream_session_durations` and :func:`stream_hits_per_minute_late`
  append the partial figures of each micro-batch, with its number, to a table and add them up when the
  result is read. They keep no state, so late lines always count, however late. A micro-batch that
  is written again after a failure holds the same figures under the same number and counts once.

Each job takes a checkpoint folder (by default under the shared work folder, keyed by the input) and
either runs the available input to completion with ``Trigger.AvailableNow`` - running it again
resumes from the checkpoint and only processes new files - or, given ``every``, keeps running with
a processing-time trigger and returns the query handle.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.time import truncate_to
from quarry.operators.windows import number_bucket_sessions, session_bucket
from quarry.plans.access_log import ACCESS_LOG_INGEST_SQL, arrival_hour, layout_ok, parse_access_log, parse_fields, parse_with_layout
from quarry.plans.sessions import SESSION_GAP_SECONDS, session_durations_of, session_table_of, timed_hits
from quarry.session import saved_path
from quarry.sources.files import input_stamp, is_file
from quarry.sources.tables import table_path

RAW_SCHEMA = "log_file string, line_no bigint, line string"
# Width of the time buckets sessions are assembled from (capped at the session gap).
SESSION_BUCKET_SECONDS = 300
LATENESS_SECONDS = 3600
# Files read in one micro-batch; bounds its size when a long backlog is waiting.
FILES_A_BATCH = 1000
INGEST_COLUMNS = ["log_file", "line_no", "ts", "client_ip", "url", "balancer_status", "sent_bytes"]


def raw_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_A_BATCH) -> DataFrame:
    """Rows of the Parquet table at ``path`` as a stream. ``path`` is normally a folder that receives
    new part files; a single file is streamed from its folder with a file-name filter."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, name = (path if "://" in path else os.path.abspath(path)).rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(writer, checkpoint: str, every: str | None) -> StreamingQuery | None:
    """With ``every`` unset, process everything available now and return when done; otherwise keep
    running with a micro-batch every ``every`` (such as ``"1 minute"``) and return the query."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


# ---------------------------------------------------------------------------------------------
# Ingest


def ingest_stream(raw: DataFrame, output: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Parse and validate every arriving line in one pass; append typed rows (``layout=valid``) and
    quarantined lines (``layout=invalid``) to the Parquet table at ``output``."""
    both = parse_with_layout(raw).select("layout", *INGEST_COLUMNS, "line")
    writer = both.writeStream.format("parquet").option("path", output).partitionBy("layout").outputMode("append")
    return _start(writer, checkpoint, every)


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    """Committed valid rows of an ingest output (the file sink's log hides uncommitted files)."""
    return spark.read.parquet(output).where(F.col("layout") == "valid").select(*INGEST_COLUMNS)


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).where(F.col("layout") == "invalid").select("log_file", "line_no", "line")


# ---------------------------------------------------------------------------------------------
# Figures of each micro-batch, added up when read


def _append_figures(hits: DataFrame, figures: dict[str, Callable[[DataFrame], DataFrame]], checkpoint: str, every: str | None) -> StreamingQuery | None:
    """Appends what each function makes of a micro-batch to the table at its path."""

    def append(batch: DataFrame, batch_id: int) -> None:
        for path, of in figures.items():
            of(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return _start(hits.writeStream.foreachBatch(append), checkpoint, every)


def _figures(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The appended rows, those of a micro-batch once, also where it was written twice."""
    return spark.read.parquet(output).dropDuplicates(["batch_id", *keys])


def hits_per_minute_stream(raw: DataFrame, output: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Appends the hits per (minute, client) of every micro-batch."""
    hits = timed_hits(parse_access_log(raw)).select("ts", "client_ip")
    of = lambda batch: batch.groupBy(truncate_to("ts", 60).alias("minute"), "client_ip").agg(F.count(F.lit(1)).alias("hits"))
    return _append_figures(hits, {output: of}, checkpoint, every)


def minute_figures(spark: SparkSession, output: str) -> DataFrame:
    """Hits and distinct clients per minute."""
    clients = _figures(spark, output, ["minute", "client_ip"]).groupBy("minute", "client_ip").agg(F.sum("hits").alias("hits"))
    return clients.groupBy("minute").agg(F.sum("hits").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("clients"))


def late_hits_stream(
    raw: DataFrame, output: str, checkpoint: str, lateness_seconds: int = LATENESS_SECONDS, every: str | None = None
) -> StreamingQuery | None:
    """Appends the hits and late hits per minute of every micro-batch to ``<output>/minutes`` and the late
    hits themselves to ``<output>/late``. A hit is late when the hour in which its file arrived began more
    than ``lateness_seconds`` after it; a file name without an hour makes no hit late."""
    hits = timed_hits(parse_fields(raw.where(layout_ok(F.col("line"))).withColumn("text", F.col("line"))))
    delay = F.unix_micros(arrival_hour(F.col("log_file"))) - F.unix_micros("ts")
    hits = hits.select("log_file", "line_no", "ts", F.col("text").alias("line"), F.coalesce(delay > lateness_seconds * 1_000_000, F.lit(False)).alias("late"))
    minutes = lambda batch: batch.groupBy(truncate_to("ts", 60).alias("minute")).agg(F.count(F.lit(1)).alias("hits"), F.count_if("late").alias("late_hits"))
    late = lambda batch: batch.where("late").drop("late")
    return _append_figures(hits, {f"{output}/minutes": minutes, f"{output}/late": late}, checkpoint, every)


def late_minute_figures(spark: SparkSession, output: str) -> DataFrame:
    """Hits per minute, late ones included, and how many of them were late."""
    minutes = _figures(spark, f"{output}/minutes", ["minute"]).groupBy("minute")
    return minutes.agg(F.sum("hits").alias("hits"), F.sum("late_hits").alias("late_hits"))


def late_hits(spark: SparkSession, output: str) -> DataFrame:
    return _figures(spark, f"{output}/late", ["log_file", "line_no"]).drop("batch_id")


def session_buckets_stream(
    raw: DataFrame, output: str, checkpoint: str, gap: int = SESSION_GAP_SECONDS, every: str | None = None
) -> StreamingQuery | None:
    """Appends first and last time and hits per (client, time bucket) of every micro-batch. A bucket is
    narrower than the session gap, so it always lies in one session."""
    hits = timed_hits(parse_access_log(raw)).select("ts", "client_ip")
    of = lambda batch: batch.groupBy("client_ip", session_bucket("ts", gap, SESSION_BUCKET_SECONDS).alias("_bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("hits")
    )
    return _append_figures(hits, {output: of}, checkpoint, every)


def session_totals(spark: SparkSession, output: str, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Session totals from the buckets of all micro-batches, numbered per client as in the batch job."""
    buckets = _figures(spark, output, ["client_ip", "_bucket"]).groupBy("client_ip", "_bucket").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("hits").alias("hits")
    )
    return session_durations_of(session_table_of(number_bucket_sessions(buckets, "client_ip", gap)))


# ---------------------------------------------------------------------------------------------
# Jobs over the tables under base_dir.


# Raise this when a stream's output layout changes; the streams then start anew.
STREAM_VERSION = 2


def _locations(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str, str]:
    """Source, output and checkpoint of a stream job, in a folder of its own for each input and version. A stream takes
    every file name once, so where the source is a single file, a new content under that name begins a new stream."""
    source = table_path(base_dir, "access_log")
    stamp = [input_stamp(spark, source)] if is_file(spark, source) else []
    root = saved_path(spark, "streams", f"{name}-{STREAM_VERSION}", source, *stamp)
    return source, f"{root}/output", f"{root}/checkpoint"


def stream_access_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    source, output, checkpoint = _locations(spark, base_dir, "access_log_ingest")
    ingest_stream(raw_log_stream(spark, source), output, checkpoint)
    return ingested_rows(spark, output)


def stream_hits_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    source, output, checkpoint = _locations(spark, base_dir, "hits_per_minute")
    hits_per_minute_stream(raw_log_stream(spark, source), output, checkpoint)
    return minute_figures(spark, output)


def stream_session_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    source, output, checkpoint = _locations(spark, base_dir, "session_durations")
    session_buckets_stream(raw_log_stream(spark, source), output, checkpoint)
    return session_totals(spark, output)


def stream_hits_per_minute_late(spark: SparkSession, base_dir: str) -> DataFrame:
    source, output, checkpoint = _locations(spark, base_dir, "hits_per_minute_late")
    late_hits_stream(raw_log_stream(spark, source), output, checkpoint)
    return late_minute_figures(spark, output)


# Reference SQL (DuckDB dialect, tables as views).
STREAM_HITS_PER_MINUTE_LATE_SQL = rf"""
WITH h AS (SELECT ts, try_strptime(regexp_extract(log_file, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}\.log$'), '%Y/%m/%d/%H.log') AS arrived
           FROM ({ACCESS_LOG_INGEST_SQL}) WHERE ts IS NOT NULL)
SELECT date_trunc('minute', ts) AS minute, count(*) AS hits,
       count(*) FILTER (WHERE epoch_us(arrived) - epoch_us(ts) > 3600000000) AS late_hits
FROM h GROUP BY 1
"""
