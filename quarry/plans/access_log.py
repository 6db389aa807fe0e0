"""Load-balancer access logs: layout validation, typed parsing, the saved parsed table and the
traffic reports computed from it.

A raw line has 19 space-separated fields (the request and the user agent are double-quoted, and the
user agent may itself hold spaces). Lines outside the layout are set apart with their file and line
number instead of failing the job, and the parse keeps every field so that Catalyst's column pruning
decides per report which ones are actually computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.time import epoch_second, parse_timestamp, truncate_to, utc_date
from quarry.operators.aggregates import observe_counters
from quarry.operators.relational import top_k
from quarry.session import saved_path
from quarry.sources.files import input_stamp, saved_version
from quarry.sources.tables import read_table, table_path

# The 19-field layout: timestamp, balancer, client ip:port, backend ip:port or '-', three decimal
# times, balancer status, backend status (digits or '-'), received bytes, sent bytes,
# "verb url protocol", "user agent" (no quote inside), ssl cipher, ssl protocol.
ACCESS_LOG_LAYOUT = (
    r"^[^ ]+ [^ ]+ [^ ]+:[0-9]+ (?:[^ ]+:[0-9]+|-)"
    r" -?[0-9]+(?:\.[0-9]+)? -?[0-9]+(?:\.[0-9]+)? -?[0-9]+(?:\.[0-9]+)?"
    r" [0-9]+ (?:[0-9]+|-) [0-9]+ [0-9]+"
    r' "[^ ]+ [^ ]+ [^ ]+" "[^"]*" [^ ]+ [^ ]+$'
)

PARSED_COLUMNS = [
    "log_file", "line_no", "ts_text", "ts", "balancer", "client_ip", "client_port", "backend_ip",
    "backend_port", "request_time", "backend_time", "response_time", "balancer_status",
    "backend_status", "received_bytes", "sent_bytes", "verb", "url", "protocol", "user_agent",
    "ssl_cipher", "ssl_protocol",
]


def layout_ok(line: Column) -> Column:
    """True when the line follows the 19-field layout (false for null)."""
    return F.coalesce(line.rlike(ACCESS_LOG_LAYOUT), F.lit(False))


def _dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def parse_fields(raw: DataFrame, line: str = "line") -> DataFrame:
    """Typed columns of a line, replacing ``line``; meaningful only where :func:`layout_ok` holds, and
    never raising on other lines (their values are garbage or null for the caller to mask).

    After validation every field except the user agent is free of spaces, so one split on spaces
    places them: 0..10 are the plain fields, 11..13 the quoted request, the last two the ssl fields,
    and whatever lies between is the quoted user agent, rejoined with its own spaces. One split is
    much cheaper than running the layout pattern again for each of the 19 fields.

    The token array is a column of its own: a projection feeding many fields is kept apart by the
    optimizer, so the line is split once per row instead of once per field."""
    staged = raw.withColumn("_tok", F.split(F.col(line), " "))
    tok = F.col("_tok")
    n = F.size(tok)
    staged = staged.withColumn("_agent", F.when(n >= 17, F.array_join(F.slice(tok, 15, n - 16), " ")))

    def t(i: int) -> Column:
        return F.try_element_at(tok, F.lit(i + 1 if i >= 0 else i))

    client = t(2)
    backend = t(3)
    client_port = F.substring_index(client, ":", -1)
    backend_port = F.substring_index(backend, ":", -1)
    verb_quoted = t(11)
    proto_quoted = t(13)
    ts_text = t(0)
    return staged.select(
        *[c for c in raw.columns if c != line],
        ts_text.alias("ts_text"),
        parse_timestamp(ts_text).alias("ts"),
        t(1).alias("balancer"),
        F.substring(client, F.lit(1), F.greatest(F.length(client) - F.length(client_port) - 1, F.lit(0))).alias(
            "client_ip"
        ),
        client_port.try_cast("int").alias("client_port"),
        F.when(
            backend != "-",
            F.substring(backend, F.lit(1), F.greatest(F.length(backend) - F.length(backend_port) - 1, F.lit(0))),
        ).alias("backend_ip"),
        F.when(backend != "-", backend_port.try_cast("int")).alias("backend_port"),
        t(4).try_cast("double").alias("request_time"),
        t(5).try_cast("double").alias("backend_time"),
        t(6).try_cast("double").alias("response_time"),
        t(7).try_cast("int").alias("balancer_status"),
        _dash_null(t(8)).try_cast("int").alias("backend_status"),
        t(9).try_cast("bigint").alias("received_bytes"),
        t(10).try_cast("bigint").alias("sent_bytes"),
        F.substring(verb_quoted, F.lit(2), F.length(verb_quoted)).alias("verb"),
        t(12).alias("url"),
        F.substring(proto_quoted, F.lit(1), F.greatest(F.length(proto_quoted) - 1, F.lit(0))).alias("protocol"),
        _dash_null(F.substring(F.col("_agent"), F.lit(2), F.greatest(F.length("_agent") - 2, F.lit(0)))).alias(
            "user_agent"
        ),
        _dash_null(t(-2)).alias("ssl_cipher"),
        _dash_null(t(-1)).alias("ssl_protocol"),
    )


def parse_access_log(raw: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Valid lines of ``raw`` (log_file, line_no, line) as typed rows; repeated lines stay repeated.

    ``on_error='quarantine'`` leaves lines outside the layout out (see :func:`bad_access_log_lines`);
    ``on_error='fail'`` makes the job fail on the first such line, naming its file and line number.
    The check is the row filter itself, so column pruning cannot remove it."""
    ok = layout_ok(F.col("line"))
    if on_error == "fail":
        problem = F.concat(F.lit("line outside the access-log layout: "), F.col("log_file"), F.lit(":"), F.col("line_no").cast("string"))
        keep = F.when(ok, F.lit(True)).otherwise(F.raise_error(problem).cast("boolean"))
    elif on_error == "quarantine":
        keep = ok
    else:
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return parse_fields(raw.where(keep).select("log_file", "line_no", "line"))


def bad_access_log_lines(raw: DataFrame) -> DataFrame:
    """Lines of ``raw`` outside the layout, blank ones included, with their file and line number."""
    return raw.where(~layout_ok(F.col("line"))).select("log_file", "line_no", "line")


def access_log_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed valid lines of the ``access_log`` table under ``base_dir``, read from the saved parsed
    table (built on first use): the regex pass over the raw text runs once, and every report then
    scans only the Parquet columns it needs."""
    return access_log_ingest(spark, base_dir)


# ---------------------------------------------------------------------------------------------
# Saved parsed table: built once, reused on restart.


def parse_with_layout(raw: DataFrame) -> DataFrame:
    """Every line of ``raw`` in one pass: ``layout`` is ``valid`` or ``invalid``; valid lines carry
    the typed fields, a digest of the line by which repeats are found, and a null ``line``, invalid lines null fields
    and their raw ``line``.

    The parse runs on every line (it never fails) and its fields are then nulled for invalid lines;
    the line is still split only once per row."""
    ok = layout_ok(F.col("line"))
    tagged = raw.select("log_file", "line_no", "line", F.when(ok, "valid").otherwise("invalid").alias("layout"))
    parsed = parse_fields(tagged.withColumn("_raw", F.col("line")), line="line")
    valid = F.col("layout") == "valid"
    typed = [F.when(valid, F.col(c)).alias(c) for c in PARSED_COLUMNS if c not in ("log_file", "line_no")]
    digest = F.when(valid, F.unhex(F.md5("_raw"))).alias("line_digest")
    return parsed.select("layout", "log_file", "line_no", *typed, digest, F.when(~valid, F.col("_raw")).alias("line"))


def write_parsed_access_log(raw: DataFrame, path: str) -> dict[str, int]:
    """One pass over the raw lines writes both outputs: ``layout=valid`` holds the typed rows sorted by
    client_ip then ts, ``layout=invalid`` the quarantined lines. The global sort is a range shuffle,
    so a very busy client is split by time over several tasks rather than landing in one.

    Returns the numbers of ``lines`` written, and of the valid, invalid and untimed ones (valid, but without a time).
    They are counted as the rows reach the files, in the last stage, of which Spark counts every task once however
    often it ran."""
    valid = F.col("layout") == "valid"
    out = parse_with_layout(raw).orderBy("layout", "client_ip", "ts", "log_file", "line_no")
    out, counts = observe_counters(
        out, "lines", lines=F.count(F.lit(1)), valid_lines=F.count_if(valid), invalid_lines=F.count_if(~valid),
        untimed_lines=F.count_if(valid & F.col("ts").isNull()),
    )
    out.write.mode("errorifexists").partitionBy("layout").parquet(path)
    return counts.get


# Raise this when the saved table's columns or the parser's results change.
PARSED_TABLE_VERSION = 2
LINE_COUNTS = "lines bigint, valid_lines bigint, invalid_lines bigint, untimed_lines bigint"


def saved_log_folder(spark: SparkSession, base_dir: str, refresh: bool = False) -> str:
    """Folder of the saved parsed table (see :func:`saved_access_log`). The counts taken while it was written lie beside it,
    in a folder of the same name with ``-counts`` after it."""
    source = table_path(base_dir, "access_log")
    raw = read_table(spark, base_dir, "access_log")

    def build(folder: str) -> None:
        counts = write_parsed_access_log(raw, folder)
        spark.createDataFrame([counts], LINE_COUNTS).coalesce(1).write.parquet(f"{folder}-counts")

    path = saved_path(spark, "tables", f"access_log_parsed-{PARSED_TABLE_VERSION}", source, input_stamp(spark, source))
    return saved_version(spark, path, build, refresh)


def saved_access_log(spark: SparkSession, base_dir: str, refresh: bool = False) -> DataFrame:
    """The saved parsed table for ``base_dir``'s access log, built if missing, if the log's files have changed since, or
    when ``refresh`` is set (see :func:`write_parsed_access_log`). A log that keeps growing is better kept as a folder of raw
    files, of which :mod:`quarry.plans.log_folder` parses only the new ones."""
    columns = parse_with_layout(read_table(spark, base_dir, "access_log")).schema
    schema = StructType([c for c in columns if c.name != "layout"] + [columns["layout"]])
    return spark.read.schema(schema).parquet(saved_log_folder(spark, base_dir, refresh))


def access_log_ingest(spark: SparkSession, base_dir: str, refresh: bool = False) -> DataFrame:
    """Typed rows of every valid access-log line, from the saved table (built on first use)."""
    return saved_access_log(spark, base_dir, refresh).where(F.col("layout") == "valid").select(*PARSED_COLUMNS)


def access_log_save_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saves the parsed log unless it is saved already, and sets what was counted on the way against the rows that the
    saved table and its quarantine hold now."""
    counted = spark.read.schema(LINE_COUNTS).parquet(f"{saved_log_folder(spark, base_dir)}-counts")
    kept = saved_access_log(spark, base_dir).groupBy().agg(
        F.count_if(F.col("layout") == "valid").alias("saved_rows"), F.count_if(F.col("layout") == "invalid").alias("quarantined_rows")
    )
    both = counted.unionByName(kept, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in both.columns])


def access_log_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine of the ingest: every line outside the 19-field layout."""
    return saved_access_log(spark, base_dir).where(F.col("layout") == "invalid").select("log_file", "line_no", "line")


# ---------------------------------------------------------------------------------------------
# Reports over parsed hits. Each takes the parsed rows, so it runs on the inline parse of the raw
# table or on the saved table alike.


def _is_5xx(c: str) -> Column:
    return F.col(c).between(500, 599)


def status_code_counts_of(hits: DataFrame) -> DataFrame:
    return hits.groupBy("balancer_status").agg(F.count(F.lit(1)).alias("hits"))


def distinct_clients_of(hits: DataFrame) -> DataFrame:
    return hits.agg(F.count_distinct("client_ip").alias("clients"))


def bytes_sent_total_of(hits: DataFrame) -> DataFrame:
    return hits.agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("sent_bytes").cast("bigint").alias("sent_bytes"),
        F.sum("received_bytes").cast("bigint").alias("received_bytes"),
    )


def bytes_by_client_of(hits: DataFrame) -> DataFrame:
    return hits.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("sent_bytes").cast("bigint").alias("sent_bytes")
    )


def top_urls_of(hits: DataFrame, k: int = 10) -> DataFrame:
    counts = hits.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_k(counts, [F.col("hits").desc(), F.col("url").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "url", "hits")


def hits_per_hour_of(hits: DataFrame) -> DataFrame:
    timed = hits.where(F.col("ts").isNotNull())
    return timed.groupBy(truncate_to("ts", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("client_ip").alias("clients"),
        F.count_if(_is_5xx("balancer_status")).alias("errors_5xx"),
    )


def backend_error_rate_of(hits: DataFrame) -> DataFrame:
    g = hits.groupBy("backend_ip").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(_is_5xx("balancer_status")).alias("errors_5xx")
    )
    return g.withColumn("error_rate", F.col("errors_5xx") / F.col("hits"))


def approx_distinct_clients_per_day_of(hits: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct clients per UTC day, next to the exact hit count.

    The sketch (2^lg_k buckets; relative standard error about 1.04 / sqrt(2^lg_k), 0.8 % at 14) is a
    compact binary value merged map-side, so its cost does not grow with the number of hits per
    day, and per-day sketches could be kept and merged into longer periods without a rescan."""
    timed = hits.where(F.col("ts").isNotNull())
    return timed.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client_ip", lg_k)).cast("bigint").alias("clients_estimate"),
    )


def approx_backend_time_quantiles_of(hits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style sketches per backend: rank error at most hits/accuracy."""
    served = hits.where(F.col("backend_ip").isNotNull() & (F.col("backend_time") >= 0))
    g = served.groupBy("backend_ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.percentile_approx("backend_time", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "backend_ip", "hits", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def arrival_hour(log_file: Column) -> Column:
    """Start of the UTC hour a log file was shipped in, from its ``.../YYYY/MM/DD/HH.log`` name; null
    when the name does not follow that form."""
    pattern = r"([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})\.log$"
    part = [F.regexp_extract(log_file, pattern, i).try_cast("int") for i in range(1, 5)]
    return F.try_make_timestamp(part[0], part[1], part[2], part[3], F.lit(0), F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))


def access_log_arrival_delay_of(hits: DataFrame) -> DataFrame:
    """Lines per whole-hour delay between a hit's own hour and the hour of the file it arrived in
    (0 for lines shipped in their own hour). The spread sizes how late a streaming job must still
    accept lines; a null delay means the file name or the timestamp could not be read."""
    delay = (epoch_second(arrival_hour(F.col("log_file"))) - epoch_second(truncate_to("ts", 3600))) / F.lit(3600)
    return hits.groupBy(delay.cast("int").alias("delay_hours")).agg(F.count(F.lit(1)).alias("lines"))


# Reports over the raw lines.


def repeated_log_lines_of(raw: DataFrame) -> DataFrame:
    """Line texts occurring in two or more rows, with their number of copies."""
    return raw.groupBy("line").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def first_log_lines_of(raw: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_k(raw.select("log_file", "line_no", "line"), [F.col("log_file"), F.col("line_no")], n, "position")
    return ranked.select(F.col("position").cast("int"), "log_file", "line_no", "line")


def access_log_summary_of(saved: DataFrame, raw: DataFrame) -> DataFrame:
    """One-row quality summary from the saved parsed table (``layout`` valid/invalid, typed columns)
    and the raw lines.

    Counters and distinct clients come from one columnar scan of the saved table (a single distinct
    count plans as a two-level aggregation), distinct lines from the raw text. The two one-row aggregates
    are stacked and folded into one row, instead of one aggregate with two distinct counts, which Spark
    would plan by multiplying every row before the shuffle."""
    v = F.col("layout") == "valid"
    counters = saved.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(v).alias("valid_lines"),
        F.count_if(~v).alias("invalid_lines"),
        F.count_if(v & F.col("ts").isNull()).alias("null_ts_lines"),
        F.count_distinct(F.when(v, F.col("client_ip"))).alias("clients"),
        F.min(F.when(v, F.col("ts"))).alias("min_ts"),
        F.max(F.when(v, F.col("ts"))).alias("max_ts"),
        F.sum(F.when(v, F.col("sent_bytes"))).cast("bigint").alias("sent_bytes"),
    )
    texts = raw.agg(F.count_distinct("line").alias("distinct_lines"))
    stacked = counters.unionByName(texts, allowMissingColumns=True)
    names = ["lines", "valid_lines", "invalid_lines", "null_ts_lines", "distinct_lines", "clients", "min_ts", "max_ts", "sent_bytes"]
    return stacked.agg(*[F.max(c).alias(c) for c in names])


# ---------------------------------------------------------------------------------------------
# Jobs over the tables under base_dir.


def status_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_code_counts_of(access_log_hits(spark, base_dir))


def distinct_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_clients_of(access_log_hits(spark, base_dir))


def bytes_sent_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return bytes_sent_total_of(access_log_hits(spark, base_dir))


def bytes_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    return bytes_by_client_of(access_log_hits(spark, base_dir))


def top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_urls_of(access_log_hits(spark, base_dir))


def hits_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return hits_per_hour_of(access_log_hits(spark, base_dir))


def backend_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return backend_error_rate_of(access_log_hits(spark, base_dir))


def approx_distinct_clients_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_clients_per_day_of(access_log_hits(spark, base_dir))


def approx_backend_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_backend_time_quantiles_of(access_log_hits(spark, base_dir))


def access_log_arrival_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log_arrival_delay_of(access_log_hits(spark, base_dir))


def repeated_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_log_lines_of(read_table(spark, base_dir, "access_log"))


def first_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_log_lines_of(read_table(spark, base_dir, "access_log"))


def access_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log_summary_of(saved_access_log(spark, base_dir), read_table(spark, base_dir, "access_log"))


# Reference SQL (DuckDB dialect, tables as views), written with one capture group per field.
ACCESS_LOG_FIELDS_PATTERN = (
    r"^([^ ]+) ([^ ]+) ([^ ]+):([0-9]+) (?:([^ ]+):([0-9]+)|-)"
    r" (-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)"
    r" ([0-9]+) ([0-9]+|-) ([0-9]+) ([0-9]+)"
    r' "([^ ]+) ([^ ]+) ([^ ]+)" "([^"]*)" ([^ ]+) ([^ ]+)$'
)
_FIELD_NAMES = ", ".join(f"'{c}'" for c in PARSED_COLUMNS if c not in ("log_file", "line_no", "ts"))
ACCESS_LOG_INGEST_SQL = f"""
WITH v AS (
  SELECT log_file, line_no, regexp_extract(line, '{ACCESS_LOG_FIELDS_PATTERN}', [{_FIELD_NAMES}]) AS f
  FROM access_log WHERE regexp_matches(line, '{ACCESS_LOG_FIELDS_PATTERN}')
)
SELECT log_file, line_no, f.ts_text, try_strptime(f.ts_text, '%Y-%m-%dT%H:%M:%S.%fZ') AS ts, f.balancer,
       f.client_ip, TRY_CAST(f.client_port AS INTEGER) AS client_port, nullif(f.backend_ip, '') AS backend_ip,
       TRY_CAST(nullif(f.backend_port, '') AS INTEGER) AS backend_port,
       CAST(f.request_time AS DOUBLE) AS request_time, CAST(f.backend_time AS DOUBLE) AS backend_time,
       CAST(f.response_time AS DOUBLE) AS response_time, TRY_CAST(f.balancer_status AS INTEGER) AS balancer_status,
       TRY_CAST(nullif(f.backend_status, '-') AS INTEGER) AS backend_status,
       TRY_CAST(f.received_bytes AS BIGINT) AS received_bytes, TRY_CAST(f.sent_bytes AS BIGINT) AS sent_bytes,
       f.verb, f.url, f.protocol, nullif(f.user_agent, '-') AS user_agent,
       nullif(f.ssl_cipher, '-') AS ssl_cipher, nullif(f.ssl_protocol, '-') AS ssl_protocol
FROM v
"""
ACCESS_LOG_BAD_LINES_SQL = f"""
SELECT log_file, line_no, line FROM access_log WHERE NOT regexp_matches(line, '{ACCESS_LOG_FIELDS_PATTERN}')
"""
ACCESS_LOG_SAVE_AUDIT_SQL = f"""
SELECT count(*) AS lines, count(i.log_file) AS valid_lines, count(*) - count(i.log_file) AS invalid_lines,
       count(i.log_file) - count(i.ts) AS untimed_lines, count(i.log_file) AS saved_rows, count(*) - count(i.log_file) AS quarantined_rows
FROM access_log a LEFT JOIN (SELECT DISTINCT log_file, line_no, ts FROM ({ACCESS_LOG_INGEST_SQL})) i USING (log_file, line_no)
"""
STATUS_CODE_COUNTS_SQL = f"SELECT balancer_status, count(*) AS hits FROM ({ACCESS_LOG_INGEST_SQL}) GROUP BY 1"
DISTINCT_CLIENTS_SQL = f"SELECT count(DISTINCT client_ip) AS clients FROM ({ACCESS_LOG_INGEST_SQL})"
BYTES_SENT_TOTAL_SQL = f"""
SELECT count(*) AS hits, CAST(sum(sent_bytes) AS BIGINT) AS sent_bytes, CAST(sum(received_bytes) AS BIGINT) AS received_bytes
FROM ({ACCESS_LOG_INGEST_SQL})
"""
BYTES_BY_CLIENT_SQL = f"""
SELECT client_ip, count(*) AS hits, CAST(sum(sent_bytes) AS BIGINT) AS sent_bytes FROM ({ACCESS_LOG_INGEST_SQL}) GROUP BY 1
"""
TOP_URLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, url) AS INTEGER) AS rank, url, hits
FROM (SELECT url, count(*) AS hits FROM ({ACCESS_LOG_INGEST_SQL}) GROUP BY url) ORDER BY hits DESC, url LIMIT 10
"""
HITS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, count(*) AS hits, count(DISTINCT client_ip) AS clients,
       count(*) FILTER (WHERE balancer_status BETWEEN 500 AND 599) AS errors_5xx
FROM ({ACCESS_LOG_INGEST_SQL}) WHERE ts IS NOT NULL GROUP BY 1
"""
BACKEND_ERROR_RATE_SQL = f"""
SELECT backend_ip, count(*) AS hits, count(*) FILTER (WHERE balancer_status BETWEEN 500 AND 599) AS errors_5xx,
       count(*) FILTER (WHERE balancer_status BETWEEN 500 AND 599) / count(*) AS error_rate
FROM ({ACCESS_LOG_INGEST_SQL}) GROUP BY 1
"""
REPEATED_LOG_LINES_SQL = "SELECT line, count(*) AS copies FROM access_log GROUP BY line HAVING count(*) >= 2"
FIRST_LOG_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY log_file, line_no) AS INTEGER) AS position, log_file, line_no, line
FROM access_log ORDER BY log_file, line_no LIMIT 3
"""
ACCESS_LOG_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM access_log) AS lines,
       count(*) AS valid_lines,
       (SELECT count(*) FROM access_log) - count(*) AS invalid_lines,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts_lines,
       (SELECT count(DISTINCT line) FROM access_log) AS distinct_lines,
       count(DISTINCT client_ip) AS clients, min(ts) AS min_ts, max(ts) AS max_ts,
       CAST(sum(sent_bytes) AS BIGINT) AS sent_bytes
FROM ({ACCESS_LOG_INGEST_SQL})
"""
ACCESS_LOG_ARRIVAL_DELAY_SQL = rf"""
SELECT CAST((epoch(make_timestamp(
            CAST(regexp_extract(log_file, '([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/([0-9]{{2}})\.log$', 1) AS BIGINT),
            CAST(regexp_extract(log_file, '([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/([0-9]{{2}})\.log$', 2) AS BIGINT),
            CAST(regexp_extract(log_file, '([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/([0-9]{{2}})\.log$', 3) AS BIGINT),
            CAST(regexp_extract(log_file, '([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/([0-9]{{2}})\.log$', 4) AS BIGINT), 0, 0))
          - epoch(date_trunc('hour', ts))) / 3600 AS INTEGER) AS delay_hours,
       count(*) AS lines
FROM ({ACCESS_LOG_INGEST_SQL}) GROUP BY 1
"""
