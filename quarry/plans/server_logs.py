"""Two days of tab-separated web-server logs: header removal, typed parsing with a quarantine, and
host and response reports across the days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import sample_with_replacement, top_k
from quarry.session import saved_path
from quarry.sources.files import input_stamp, materialize_once, path_below, read_log_files
from quarry.sources.tables import read_table

# The header line every file starts with (and that recurs inside files).
SERVER_LOG_HEADER = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes"
FIRST_DAY = dt.date(2026, 7, 1)
SECOND_DAY = dt.date(2026, 8, 1)
SIGNED_DIGITS = r"^-?[0-9]+$"


def host_of(line: Column) -> Column:
    """Text before the first tab, or the whole line when it has none."""
    return F.substring_index(line, "\t", 1)


# Epoch seconds of the years 1 to 9999, outside of which a time has no timestamp.
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)


def data_lines(raw: DataFrame) -> DataFrame:
    """Every line except header lines, wherever they occur; invalid lines are kept."""
    return raw.where(F.col("line") != F.lit(SERVER_LOG_HEADER))


def parse_with_layout(raw: DataFrame) -> DataFrame:
    """Every data line in one pass: valid lines split on tabs into exactly 7 fields whose time and response
    are optional-minus digits. They have ``layout`` ``valid``, typed fields and a null ``line``; the others have
    ``invalid``, null fields and their ``line``."""
    staged = data_lines(raw).withColumn("_f", F.split(F.col("line"), "\t", -1))
    g = lambda i: F.get(F.col("_f"), F.lit(i))
    ok = F.coalesce((F.size("_f") == 7) & g(2).rlike(SIGNED_DIGITS) & g(5).rlike(SIGNED_DIGITS), F.lit(False))
    time = g(2).try_cast("bigint")
    fields = {
        "host": g(0),
        "logname": g(1),
        "time": time,
        "ts": F.when(time.between(*TIMESTAMP_SECONDS), F.timestamp_seconds(time)),
        "method": g(3),
        "url": g(4),
        "response": g(5).try_cast("int"),
        "bytes": F.when(~g(6).isin("", "-"), g(6).try_cast("bigint")),
    }
    return staged.withColumn("_ok", ok).select(
        "log_day",
        "log_file",
        "line_no",
        *[F.when(F.col("_ok"), value).alias(name) for name, value in fields.items()],
        F.when(~F.col("_ok"), F.col("line")).alias("line"),
        F.when(F.col("_ok"), "valid").otherwise("invalid").alias("layout"),
    )


def split_by_layout(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)``: typed requests, and the lines set apart with log_day, log_file and line_no."""
    valid = lines.where(F.col("layout") == "valid").drop("layout", "line")
    return valid, lines.where(F.col("layout") == "invalid").select("log_day", "log_file", "line_no", "line")


def parse_server_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and invalid lines of ``raw``, see :func:`parse_with_layout`."""
    return split_by_layout(parse_with_layout(raw))


# Raise this when the saved table's columns or the parser's results change.
PARSED_TABLE_VERSION = 1


def load_server_logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Typed requests and invalid lines of the raw files in ``folder``, which holds one folder for each day,
    named by its date. Both are saved in one pass, and parsed anew when files have changed."""
    files = read_log_files(spark, folder)
    below = path_below(F.col("log_file"), folder)
    day = F.substring_index(below, "/", 1)
    raw = files.select(day.try_cast("date").alias("log_day"), F.substring(below, F.length(day) + 2, F.length(below)).alias("log_file"), "line_no", "line")
    lines = parse_with_layout(raw)
    path = saved_path(spark, "tables", f"server_log_parsed-{PARSED_TABLE_VERSION}", folder, input_stamp(spark, folder))
    save = lambda target: lines.write.partitionBy("layout").parquet(target)
    return split_by_layout(materialize_once(spark, path, save, schema=lines.schema))


def page_changes_of(requests: DataFrame, first_day: dt.date = FIRST_DAY, second_day: dt.date = SECOND_DAY) -> DataFrame:
    """Requests and distinct hosts of every page on two days. Requests are counted per page and host first, so
    a busy page or host is small before it reaches one task."""
    on = lambda day: F.col("log_day") == F.lit(day)
    hosts = requests.where(on(first_day) | on(second_day)).groupBy("url", "host").agg(
        F.count_if(on(first_day)).alias("first"), F.count_if(on(second_day)).alias("second")
    )
    pages = hosts.groupBy("url").agg(
        F.sum("first").alias("first_requests"),
        F.sum("second").alias("second_requests"),
        F.count_if(F.col("first") > 0).alias("first_hosts"),
        F.count_if(F.col("second") > 0).alias("second_hosts"),
    )
    return pages.withColumn("change", F.col("second_requests") - F.col("first_requests"))


def server_page_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How the traffic of each page changed between two days of raw log files, see :func:`load_server_logs`."""
    return page_changes_of(load_server_logs(spark, folder)[0])


def common_hosts_of(raw: DataFrame) -> DataFrame:
    """Hosts with a line on both days: one aggregation that keeps a flag for each day and host."""
    days = data_lines(raw).groupBy(host_of(F.col("line")).alias("host")).agg(
        F.bool_or(F.col("log_day") == F.lit(FIRST_DAY)).alias("first"), F.bool_or(F.col("log_day") == F.lit(SECOND_DAY)).alias("second")
    )
    return days.where("first and second").select("host")


def hosts_only_first_day_of(raw: DataFrame) -> DataFrame:
    """First-day lines whose host never appears on the second day. The second day is reduced to its
    distinct hosts (partial aggregation) before the anti join. Adaptive execution measures that side
    once its shuffle is written and broadcasts it when small; otherwise the join stays a shuffle join
    and a host with a large share of first-day lines is split by AQE's skew handling."""
    lines = data_lines(raw).select("log_day", "log_file", "line_no", host_of(F.col("line")).alias("host"))
    first = lines.where(F.col("log_day") == F.lit(FIRST_DAY)).select("log_file", "line_no", "host")
    second_hosts = lines.where(F.col("log_day") == F.lit(SECOND_DAY)).select("host").distinct()
    return first.join(second_hosts, "host", "left_anti").select("log_file", "line_no", "host")


def server_response_counts_of(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("log_day", "response").agg(F.count(F.lit(1)).alias("requests"))


def server_top_hosts_of(parsed: DataFrame, k: int = 10) -> DataFrame:
    counts = parsed.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_k(counts, [F.col("requests").desc(), F.col("host").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "host", "requests")


def server_bytes_by_host_of(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_distinct("log_day").alias("days"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over the tables under base_dir.


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "server_log")


def server_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_server_log(_raw(spark, base_dir))[0]


def server_log_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_server_log(_raw(spark, base_dir))[1]


def merged_server_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_lines(_raw(spark, base_dir)).select("log_day", "log_file", "line_no", "line")


def common_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return common_hosts_of(_raw(spark, base_dir))


def sample_merged_logs(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 20260701) -> DataFrame:
    return sample_with_replacement(merged_server_lines(spark, base_dir), fraction, seed)


def hosts_only_first_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return hosts_only_first_day_of(_raw(spark, base_dir))


def server_response_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return server_response_counts_of(server_log_parse(spark, base_dir))


def server_top_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return server_top_hosts_of(server_log_parse(spark, base_dir))


def server_bytes_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return server_bytes_by_host_of(server_log_parse(spark, base_dir))


# Reference SQL (DuckDB dialect, tables as views) stating what the jobs above return.
SERVER_DATA_LINES_SQL = "SELECT * FROM server_log WHERE line <> 'host' || chr(9) || 'logname' || chr(9) || 'time' || chr(9) || 'method' || chr(9) || 'url' || chr(9) || 'response' || chr(9) || 'bytes'"

SERVER_LOG_PARSE_SQL = f"""
WITH d AS ({SERVER_DATA_LINES_SQL}),
s AS (SELECT *, string_split(line, chr(9)) AS f FROM d),
v AS (SELECT * FROM s WHERE len(f) = 7 AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[6], '-?[0-9]+'))
SELECT log_day, log_file, line_no, f[1] AS host, f[2] AS logname, CAST(f[3] AS BIGINT) AS time,
       make_timestamp(CAST(f[3] AS BIGINT) * 1000000) AS ts, f[4] AS method, f[5] AS url,
       TRY_CAST(f[6] AS INTEGER) AS response,
       CASE WHEN f[7] IN ('', '-') THEN NULL ELSE TRY_CAST(f[7] AS BIGINT) END AS bytes
FROM v
"""

MERGED_SERVER_LINES_SQL = f"SELECT log_day, log_file, line_no, line FROM ({SERVER_DATA_LINES_SQL})"

COMMON_HOSTS_SQL = f"""
WITH d AS (SELECT log_day, split_part(line, chr(9), 1) AS host FROM ({SERVER_DATA_LINES_SQL}))
SELECT host FROM d WHERE log_day = DATE '2026-07-01'
INTERSECT
SELECT host FROM d WHERE log_day = DATE '2026-08-01'
"""

HOSTS_ONLY_FIRST_DAY_SQL = f"""
WITH d AS (SELECT log_day, log_file, line_no, split_part(line, chr(9), 1) AS host FROM ({SERVER_DATA_LINES_SQL}))
SELECT log_file, line_no, host FROM d
WHERE log_day = DATE '2026-07-01'
  AND host NOT IN (SELECT host FROM d WHERE log_day = DATE '2026-08-01')
"""

SERVER_RESPONSE_COUNTS_SQL = f"SELECT log_day, response, count(*) AS requests FROM ({SERVER_LOG_PARSE_SQL}) GROUP BY ALL"

SERVER_TOP_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INTEGER) AS rank, host, requests
FROM (SELECT host, count(*) AS requests FROM ({SERVER_LOG_PARSE_SQL}) GROUP BY host)
ORDER BY requests DESC, host LIMIT 10
"""

SERVER_BYTES_BY_HOST_SQL = f"""
SELECT host, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT log_day) AS days
FROM ({SERVER_LOG_PARSE_SQL}) GROUP BY host
"""

SERVER_LOG_BAD_LINES_SQL = f"""
WITH d AS ({SERVER_DATA_LINES_SQL}),
s AS (SELECT *, string_split(line, chr(9)) AS f FROM d)
SELECT log_day, log_file, line_no, line FROM s
WHERE NOT (len(f) = 7 AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[6], '-?[0-9]+'))
"""
