"""Visitors over time: who returns, how many came within a day, and whom failing backends met.

All three work on summaries of the hits by client or backend and stretch of time, which are small next to the log and are
made by partial aggregation, so a busy client or a broken backend doesn't burden one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import truncate_to, utc_date
from quarry.operators.windows import session_bucket, session_buckets
from quarry.plans.access_log import ACCESS_LOG_INGEST_SQL, access_log_hits
from quarry.plans.sessions import SESSION_GAP_SECONDS, SESSION_SPANS_SQL, SESSIONIZE_HITS_SQL, session_table_of, timed_hits
from quarry.session import saved_path
from quarry.sources.files import input_stamp, materialize_once
from quarry.sources.tables import table_path

PERIOD_HOURS = 24
SKETCH_BUCKETS = 14  # binary logarithm; estimates are off by about 0.8 %
FAILURE_GAP_SECONDS = 300
CELL_SECONDS = 3600


def visitor_retention_of(hits: DataFrame) -> DataFrame:
    """For the visitors whose first hit was on ``first_day``, how many have a hit ``days_later`` days after it."""
    days = timed_hits(hits).select("client_ip", utc_date("ts").alias("day")).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("client_ip")))  # a row per client and day
    return first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("visitors"))


def hourly_visitors_of(hits: DataFrame) -> DataFrame:
    """One row per UTC hour with hits: their number and a mergeable sketch of the clients."""
    return timed_hits(hits).groupBy(truncate_to("ts", 3600).alias("hour")).agg(
        F.count("*").alias("hits"), F.hll_sketch_agg("client_ip", SKETCH_BUCKETS).alias("clients")
    )


def visitors_within_of(hourly: DataFrame, hours: int = PERIOD_HOURS) -> DataFrame:
    """For every hour of the summaries, hits and estimated distinct clients of the ``hours`` hours up to its end. Only summaries
    are read; each counts for its own hour and those after it."""
    later = F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    counted = hourly.withColumn("later", later).withColumn("hour", F.timestamp_seconds(F.unix_timestamp("hour") + F.col("later") * 3600))
    known = hourly.select("hour")
    merged = counted.join(known, "hour", "left_semi").groupBy("hour").agg(F.sum("hits").alias("hits"), F.hll_union_agg("clients").alias("clients"))
    return merged.select("hour", "hits", F.hll_sketch_estimate("clients").alias("clients_estimate"))


def _cell(ts: str | Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(CELL_SECONDS * 1_000_000))


def _sessions_up_to(sessions: DataFrame, time: str, periods: DataFrame, until: str, strictly: bool, name: str) -> DataFrame:
    """``periods`` with the number of sessions whose ``time`` is at or before (``strictly``: before) the period's ``until``.

    Those of earlier hours are a running sum over hours; only the sessions of the same hour are compared one by one, after equal
    times have become one row."""
    times = sessions.groupBy(_cell(time).alias("cell"), F.col(time).alias("at")).agg(F.count("*").alias("n"))
    hours = times.groupBy("cell").agg(F.sum("n").alias("n"))
    hours = hours.union(periods.select(_cell(until), F.lit(0).cast("bigint")).distinct()).groupBy("cell").agg(F.sum("n").alias("n"))
    # a row for each hour of the log's time
    earlier = hours.select("cell", F.coalesce(F.sum("n").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    placed = periods.withColumn("cell", _cell(until)).join(earlier, "cell")
    reached = F.col("at") < F.col(until) if strictly else F.col("at") <= F.col(until)
    keys = ["backend_ip", "started"]
    inside = placed.select(*keys, "cell", until).join(times, "cell").where(reached).groupBy(*keys).agg(F.sum("n").alias("inside"))
    same = [F.col(f"p.{k}").eqNullSafe(F.col(f"i.{k}")) for k in keys]
    joined = placed.alias("p").join(inside.alias("i"), same, "left")
    return joined.select(*(F.col(f"p.{c}") for c in periods.columns), (F.col("p.earlier") + F.coalesce("i.inside", F.lit(0))).alias(name))


def backend_failures_of(hits: DataFrame, gap_seconds: int = FAILURE_GAP_SECONDS) -> DataFrame:
    """Periods in which errors of a backend followed one another by at most ``gap_seconds``, with the sessions under way meanwhile
    and those that met one of these errors.

    Errors are summed up in stretches no longer than the gap, which can't be divided between periods. The sessions under way
    are those begun by a period's end less those over before its start, so periods and sessions are never paired."""
    hits = timed_hits(hits).select("client_ip", "ts", "backend_ip", "balancer_status")
    width = gap_seconds * 1_000_000
    errors = hits.where("balancer_status between 500 and 599").withColumn("stretch", F.floor(F.unix_micros("ts") / F.lit(width)))
    stretches = errors.groupBy("backend_ip", "stretch").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("errors"))
    backend = Window.partitionBy("backend_ip").orderBy("stretch")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(backend)) > width
    stretches = stretches.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    stretches = stretches.withColumn("period", F.sum("apart").over(backend)).checkpoint()
    periods = stretches.groupBy("backend_ip", "period").agg(F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("errors").alias("errors"))

    buckets = session_buckets(hits, "client_ip", "ts", SESSION_GAP_SECONDS).checkpoint()
    sessions = session_table_of(buckets)
    periods = _sessions_up_to(sessions, "first_ts", periods, "ended", False, "begun")
    periods = _sessions_up_to(sessions, "last_ts", periods, "started", True, "over")

    met = errors.select("backend_ip", "stretch", "client_ip", session_bucket("ts", SESSION_GAP_SECONDS).alias("_bucket")).distinct()
    met = met.join(buckets.select("client_ip", "_bucket", "session_no"), ["client_ip", "_bucket"])
    numbers = stretches.select(F.col("backend_ip").alias("b"), F.col("stretch").alias("s"), "period")
    met = met.join(numbers, F.col("backend_ip").eqNullSafe(F.col("b")) & (F.col("stretch") == F.col("s")))
    failed = met.select("b", "period", "client_ip", "session_no").distinct().groupBy("b", F.col("period").alias("p")).agg(F.count("*").alias("failed_sessions"))
    return periods.join(failed, F.col("backend_ip").eqNullSafe(F.col("b")) & (F.col("period") == F.col("p"))).select(
        "backend_ip", "started", "ended", "errors", (F.col("begun") - F.col("over")).alias("sessions"), "failed_sessions"
    )


# ---------------------------------------------------------------------------------------------
# Jobs over the tables under base_dir.


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitor_retention_of(access_log_hits(spark, base_dir))


def clients_last_24_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saves the hourly summaries, unless they are saved already, and answers from them."""
    source = table_path(base_dir, "access_log")
    path = saved_path(spark, "tables", "hourly_visitors-1", source, input_stamp(spark, source))
    hourly = hourly_visitors_of(access_log_hits(spark, base_dir))
    return visitors_within_of(materialize_once(spark, path, lambda folder: hourly.write.parquet(folder), schema=hourly.schema))


def backend_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return backend_failures_of(access_log_hits(spark, base_dir))


# Reference SQL (DuckDB dialect, tables as views).
VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT client_ip, CAST(ts AS DATE) AS day FROM ({ACCESS_LOG_INGEST_SQL}) WHERE ts IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY client_ip) AS first_day FROM d)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors FROM f GROUP BY 1, 2
"""
BACKEND_FAILURES_SQL = f"""
WITH e AS (SELECT DISTINCT log_file, line_no, i.ts, backend_ip, session_id FROM ({ACCESS_LOG_INGEST_SQL}) i JOIN ({SESSIONIZE_HITS_SQL}) s USING (log_file, line_no)
           WHERE balancer_status BETWEEN 500 AND 599),
g AS (SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY backend_ip ORDER BY ts) > 300000000, false) AS apart FROM e),
n AS (SELECT *, sum(apart::INT) OVER (PARTITION BY backend_ip ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM g),
p AS (SELECT backend_ip, min(ts) AS started, max(ts) AS ended, count(*) AS errors, count(DISTINCT session_id) AS failed_sessions FROM n GROUP BY backend_ip, period)
SELECT backend_ip, started, ended, errors, count(*) AS sessions, failed_sessions
FROM p JOIN ({SESSION_SPANS_SQL}) s ON s.first_ts <= ended AND s.last_ts >= started GROUP BY ALL
"""
