"""How visitors use the shop: the pages they move between and how fast they send requests.

A line that was delivered again is the same request, so these reports count every line text once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.windows import number_bucket_sessions, session_bucket
from quarry.plans.access_log import saved_access_log
from quarry.plans.sessions import SESSION_GAP_SECONDS, SESSIONIZE_HITS_SQL

PEAK_SECONDS = 60
# Width of the time buckets that requests are ordered in; bounds what one busy client gives to a task.
BUCKET_SECONDS = 60


def unique_requests_of(saved: DataFrame) -> DataFrame:
    """Client, time, page address and place of the requests with a time in the saved log; of equal lines, known by
    their digest, only the first by file and line number."""
    same = ["line_digest", "client_ip", "ts", "url"]  # all equal where the digest is
    first = saved.where("layout = 'valid' and ts is not null").groupBy(*same).agg(F.min(F.struct("log_file", "line_no")).alias("first"))
    return first.select("client_ip", "ts", "first.log_file", "first.line_no", "url")


def page_transitions_of(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Steps between the pages of a session, with a null page before its first and after its last.

    Requests are ordered within (client, time bucket) only. The first of a bucket follows the last page of
    the client's bucket before, which the bucket summary holds. ``requests`` is read twice, so it should be
    a saved table."""
    order = ["ts", "log_file", "line_no"]
    page = F.substring_index("url", "?", 1)
    hits = requests.select("client_ip", *order, page.alias("page"), session_bucket("ts", gap_seconds, BUCKET_SECONDS).alias("_bucket"))
    buckets = number_bucket_sessions(
        hits.groupBy("client_ip", "_bucket").agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("hits"),
            F.max(F.struct(*order, "page"))["page"].alias("last_page"),
        ),
        gap_seconds=gap_seconds,
    )
    client = Window.partitionBy("client_ip").orderBy("_bucket")
    goes_on = F.lag("session_no").over(client) == F.col("session_no")
    buckets = buckets.select(
        "client_ip", "_bucket", "session_no", "last_page",
        F.when(goes_on, F.lag("last_page").over(client)).alias("page_before"),
        F.coalesce(F.lead("session_no").over(client) != F.col("session_no"), F.lit(True)).alias("ends"),
    )
    before = F.lag("page").over(Window.partitionBy("client_ip", "_bucket").orderBy(*order))
    steps = hits.withColumn("before", before).join(buckets, ["client_ip", "_bucket"])
    steps = steps.select("client_ip", "session_no", F.coalesce("before", "page_before").alias("from_page"), F.col("page").alias("to_page"))
    exits = buckets.where("ends").select("client_ip", "session_no", "last_page", F.lit(None).cast("string"))
    in_session = steps.union(exits).groupBy("from_page", "to_page", "client_ip", "session_no").agg(F.count("*").alias("n"))
    return in_session.groupBy("from_page", "to_page").agg(F.sum("n").alias("transitions"), F.count("*").alias("sessions"))


def client_peak_rate_of(requests: DataFrame, seconds: int = PEAK_SECONDS) -> DataFrame:
    """Requests of each client, the most within any ``seconds``, and the earliest time at which such a
    stretch starts.

    A stretch that starts in one bucket of that width ends in the next, so every request joins its own
    bucket and the one before. There, the number up to the end of a stretch less the number before its start
    is what it holds; both are running sums, so a bucket takes one sort however many requests it has."""
    width = seconds * 1_000_000
    times = requests.groupBy("client_ip", F.unix_micros("ts").alias("at")).agg(F.count("*").alias("n"))
    own = F.floor(F.col("at") / F.lit(width))
    times = times.withColumn("own", own).withColumn("bucket", F.explode(F.array(own - 1, own)))
    bucket = Window.partitionBy("client_ip", "bucket")
    until = lambda *order: F.sum("n").over(bucket.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    times = times.withColumn("earlier", until("at") - F.col("n"))
    request = F.struct("at", F.lit(1).alias("kind"), "n", F.lit(None).cast("bigint").alias("start"))
    end = F.struct((F.col("at") + width).alias("at"), F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("n"), F.col("at").alias("start"))
    starts_here = F.col("own") == F.col("bucket")
    events = times.select("client_ip", "bucket", "earlier", F.col("n").alias("here"), F.explode(F.when(starts_here, F.array(request, end)).otherwise(F.array(request))).alias("e"))
    events = events.select("client_ip", "bucket", "earlier", "here", "e.*")
    held = events.withColumn("held", until("at", "kind") - F.col("earlier")).where("start is not null")
    best = held.groupBy("client_ip").agg(F.sum("here").alias("hits"), F.max(F.struct("held", (-F.col("start")).alias("start"))).alias("best"))
    return best.select("client_ip", "hits", F.col("best.held").alias("peak_hits"), F.timestamp_micros(-F.col("best.start")).alias("peak_start"))


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries, steps and exits of all sessions. The unique requests are checkpointed once."""
    return page_transitions_of(unique_requests_of(saved_access_log(spark, base_dir)).checkpoint())


def client_peak_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    timed = saved_access_log(spark, base_dir).where("layout = 'valid' and ts is not null")
    return client_peak_rate_of(timed.select("line_digest", "client_ip", "ts").distinct())


# Reference SQL (DuckDB dialect, tables as views): plain windows over whole clients.
_UNIQUE_LINES_SQL = """
access_log AS (SELECT * FROM main.access_log QUALIFY row_number() OVER (PARTITION BY line ORDER BY log_file, line_no) = 1)
"""
PAGE_TRANSITIONS_SQL = f"""
WITH {_UNIQUE_LINES_SQL},
h AS (SELECT *, split_part(url, '?', 1) AS page FROM ({SESSIONIZE_HITS_SQL})),
s AS (SELECT session_id, page, lag(page) OVER w AS before, lead(page) OVER w AS after FROM h
      WINDOW w AS (PARTITION BY session_id ORDER BY ts, log_file, line_no)),
steps AS (SELECT session_id, before AS from_page, page AS to_page FROM s
          UNION ALL SELECT session_id, page, NULL FROM s WHERE after IS NULL)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions FROM steps GROUP BY from_page, to_page
"""
CLIENT_PEAK_RATE_SQL = f"""
WITH {_UNIQUE_LINES_SQL},
c AS (SELECT client_ip, ts, count(*) OVER (PARTITION BY client_ip ORDER BY epoch_us(ts)
             RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS held FROM ({SESSIONIZE_HITS_SQL})),
p AS (SELECT *, max(held) OVER (PARTITION BY client_ip) AS peak FROM c)
SELECT client_ip, count(*) AS hits, max(held) AS peak_hits, min(ts) FILTER (WHERE held = peak) AS peak_start FROM p GROUP BY client_ip
"""
