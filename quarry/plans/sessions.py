"""Web sessions over parsed access-log hits: 30-minute inactivity sessions per client IP and the
engagement metrics built on them.

Session time is the sum of the gaps of a session's hits, *including* the idle gap that opened it,
so it can exceed the session's span; a client's first session totals null when it is a single hit.
:func:`session_spans_of` gives the conventional last-minus-first figure alongside.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import epoch_second, utc_date
from quarry.operators.relational import top_k
from quarry.operators.windows import session_bucket, session_buckets, sessionize
from quarry.plans.access_log import ACCESS_LOG_INGEST_SQL, access_log_hits, access_log_ingest
from quarry.session import saved_path
from quarry.sources.tables import table_path

SESSION_GAP_SECONDS = 1800


def _session_id():
    return F.concat(F.col("client_ip"), F.lit("_"), F.col("session_no").cast("string"))


def timed_hits(hits: DataFrame) -> DataFrame:
    """The hits that take part in sessions: parsed rows with a timestamp."""
    return hits.where(F.col("ts").isNotNull())


def sessionize_hits_of(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per hit with a timestamp: its gap to the client's previous hit and its session id."""
    timed = timed_hits(hits).select("log_file", "line_no", "client_ip", "ts", "url")
    return sessionize(timed, user="client_ip", ts="ts", gap_seconds=gap_seconds, tiebreak=("log_file", "line_no"))


def session_buckets_of(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    return session_buckets(timed_hits(hits).select("client_ip", "ts"), "client_ip", "ts", gap_seconds)


def session_table_of(buckets: DataFrame) -> DataFrame:
    """One row per session from the bucket summary: first/last timestamp, hits and the gap-sum total
    (null only for a client's first session when it is a single hit)."""
    return buckets.groupBy("client_ip", "session_no").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.sum("gap_sum").cast("bigint").alias("total_session_time"),
    )


def session_durations_of(sessions: DataFrame) -> DataFrame:
    return sessions.select(_session_id().alias("session_id"), "client_ip", "total_session_time")


def session_spans_of(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        _session_id().alias("session_id"),
        "client_ip",
        "first_ts",
        "last_ts",
        "hits",
        (epoch_second("last_ts") - epoch_second("first_ts")).cast("bigint").alias("span_seconds"),
    )


def average_session_time_of(durations: DataFrame) -> DataFrame:
    """Mean of non-null session totals, and how many there are (null sessions are left out)."""
    return durations.agg(
        F.avg("total_session_time").alias("avg_session_time"),
        F.count("total_session_time").alias("sessions"),
    )


def unique_urls_per_session_of(hits: DataFrame, buckets: DataFrame) -> DataFrame:
    """Distinct URLs per session. URLs are first made distinct per (client, bucket) - with partial
    aggregation, so repeated requests are combined before the shuffle - then mapped to sessions
    through the bucket summary and counted per session."""
    timed = timed_hits(hits)
    per_bucket = timed.select("client_ip", session_bucket("ts", SESSION_GAP_SECONDS).alias("_bucket"), "url").distinct()
    mapped = per_bucket.join(buckets.select("client_ip", "_bucket", "session_no"), ["client_ip", "_bucket"])
    g = mapped.groupBy("client_ip", "session_no").agg(F.count_distinct("url").alias("unique_urls"))
    return g.select(_session_id().alias("session_id"), "unique_urls")


def most_engaged_sessions_of(durations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with the largest total, ties by session id; a client may appear twice."""
    ranked = top_k(
        durations.where(F.col("total_session_time").isNotNull()),
        [F.col("total_session_time").desc(), F.col("session_id").asc()],
        k,
    )
    return ranked.select(F.col("rank").cast("int"), "session_id", "client_ip", "total_session_time")


def sessions_per_client_of(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def daily_sessions_of(sessions: DataFrame) -> DataFrame:
    """Per UTC day on which sessions start: sessions, distinct clients, mean hits per session and
    mean span in seconds - the engagement trend over the log's days."""
    return sessions.groupBy(utc_date("first_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("client_ip").alias("clients"),
        F.avg("hits").alias("avg_hits"),
        F.avg(epoch_second("last_ts") - epoch_second("first_ts")).alias("avg_span_seconds"),
    )


def session_durations_span_report_of(sessions: DataFrame) -> DataFrame:
    """Per client, the mean session total next to the mean conventional span. Sessions without a total
    count in the span only."""
    report = sessions.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(epoch_second("last_ts") - epoch_second("first_ts")).alias("avg_span_seconds"),
        F.count("total_session_time").alias("timed_sessions"),
        F.avg("total_session_time").alias("avg_session_time"),
    )
    return report.withColumn("difference", F.col("avg_session_time") - F.col("avg_span_seconds"))


# ---------------------------------------------------------------------------------------------
# Jobs over the tables under base_dir.


def _sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_table_of(session_buckets_of(access_log_hits(spark, base_dir)))


def sessionize_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessionize_hits_of(access_log_hits(spark, base_dir)).select(
        "log_file", "line_no", "client_ip", "ts", "url", "gap_seconds", "session_id"
    )


def session_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_durations_of(_sessions(spark, base_dir))


def session_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_spans_of(_sessions(spark, base_dir))


def average_session_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return average_session_time_of(session_durations(spark, base_dir))


def unique_urls_per_session(spark: SparkSession, base_dir: str) -> DataFrame:
    hits = access_log_hits(spark, base_dir)
    return unique_urls_per_session_of(hits, session_buckets_of(hits))


def most_engaged_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_engaged_sessions_of(session_durations(spark, base_dir))


def sessions_per_client(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions_per_client_of(_sessions(spark, base_dir))


def daily_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_sessions_of(_sessions(spark, base_dir))


def session_durations_span_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_durations_span_report_of(_sessions(spark, base_dir))


def weblog_session_report(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end job: reuse the saved parsed log (ingesting and saving it, quarantine included, when
    missing), sessionize, write the URLs-per-session table and the ten most engaged sessions, and
    return a one-row summary.

    The bucket summary is checkpointed to the shared checkpoint folder once, so the written outputs
    and the summary row do not sessionize the log again each. Outputs go to a new folder for every
    run under ``output_dir`` (default: the reports area of the work folder)."""
    hits = access_log_ingest(spark, base_dir)
    buckets = session_buckets_of(hits).checkpoint(eager=True)
    sessions = session_table_of(buckets)
    durations = session_durations_of(sessions)
    run_dir = output_dir or saved_path(spark, "reports", "weblog_session_report", table_path(base_dir, "access_log"))
    run_dir = f"{run_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    unique_urls_per_session_of(hits, buckets).write.mode("errorifexists").parquet(f"{run_dir}/unique_urls_per_session")
    most_engaged_sessions_of(durations).write.mode("errorifexists").parquet(f"{run_dir}/most_engaged_sessions")
    return sessions.agg(
        F.avg("total_session_time").alias("avg_session_time"),
        F.count("total_session_time").alias("sessions"),
        F.count(F.lit(1)).alias("all_sessions"),
        F.sum("hits").cast("bigint").alias("hits"),
    )


# Reference SQL (DuckDB dialect, tables as views): plain per-client windows over the whole client.
SESSIONIZE_HITS_SQL = f"""
WITH h AS (SELECT log_file, line_no, client_ip, ts, url, epoch_us(ts) // 1000000 AS sec
           FROM ({ACCESS_LOG_INGEST_SQL}) WHERE ts IS NOT NULL),
g AS (SELECT *, sec - lag(sec) OVER (PARTITION BY client_ip ORDER BY ts, log_file, line_no) AS gap_seconds FROM h),
s AS (SELECT *, sum(CASE WHEN gap_seconds >= 1800 THEN 1 ELSE 0 END) OVER (
        PARTITION BY client_ip ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT log_file, line_no, client_ip, ts, url, gap_seconds, client_ip || '_' || CAST(session_no AS VARCHAR) AS session_id FROM s
"""
SESSION_DURATIONS_SQL = f"""
SELECT session_id, client_ip, CAST(sum(gap_seconds) AS BIGINT) AS total_session_time
FROM ({SESSIONIZE_HITS_SQL}) GROUP BY session_id, client_ip
"""
SESSION_SPANS_SQL = f"""
SELECT session_id, client_ip, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hits,
       epoch_us(max(ts)) // 1000000 - epoch_us(min(ts)) // 1000000 AS span_seconds
FROM ({SESSIONIZE_HITS_SQL}) GROUP BY session_id, client_ip
"""
AVERAGE_SESSION_TIME_SQL = f"""
SELECT avg(total_session_time) AS avg_session_time, count(total_session_time) AS sessions FROM ({SESSION_DURATIONS_SQL})
"""
UNIQUE_URLS_PER_SESSION_SQL = f"SELECT session_id, count(DISTINCT url) AS unique_urls FROM ({SESSIONIZE_HITS_SQL}) GROUP BY session_id"
MOST_ENGAGED_SESSIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_session_time DESC, session_id) AS INTEGER) AS rank,
       session_id, client_ip, total_session_time
FROM ({SESSION_DURATIONS_SQL}) WHERE total_session_time IS NOT NULL
ORDER BY total_session_time DESC, session_id LIMIT 10
"""
SESSIONS_PER_CLIENT_SQL = f"""
SELECT client_ip, count(DISTINCT session_id) AS sessions, count(*) AS hits, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({SESSIONIZE_HITS_SQL}) GROUP BY client_ip
"""
WEBLOG_SESSION_REPORT_SQL = f"""
SELECT (SELECT avg_session_time FROM ({AVERAGE_SESSION_TIME_SQL})) AS avg_session_time,
       (SELECT sessions FROM ({AVERAGE_SESSION_TIME_SQL})) AS sessions,
       (SELECT count(*) FROM ({SESSION_DURATIONS_SQL})) AS all_sessions,
       (SELECT count(*) FROM ({SESSIONIZE_HITS_SQL})) AS hits
"""
DAILY_SESSIONS_SQL = f"""
SELECT CAST(first_ts AS DATE) AS day, count(*) AS sessions, count(DISTINCT client_ip) AS clients,
       avg(hits) AS avg_hits, avg(span_seconds) AS avg_span_seconds
FROM ({SESSION_SPANS_SQL}) GROUP BY 1
"""
SESSION_DURATIONS_SPAN_REPORT_SQL = f"""
SELECT client_ip, count(*) AS sessions, avg(span_seconds) AS avg_span_seconds, count(total_session_time) AS timed_sessions,
       avg(total_session_time) AS avg_session_time, avg(total_session_time) - avg(span_seconds) AS difference
FROM ({SESSION_SPANS_SQL}) JOIN ({SESSION_DURATIONS_SQL}) USING (session_id, client_ip) GROUP BY client_ip
"""
