"""Access-log layout, typed parsing, the build-once saved table and the quarantine, on invented
lines (addresses come from documentation ranges; the agents are made up for the test)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import access_log as A
from quarry.sources.files import materialize_once

GOOD = (
    '2024-01-01T09:00:00.250000Z shop 192.0.2.1:40000 10.0.0.1:80 0.00002 0.03 0.00002 200 200 0 512 '
    '"GET https://example.com:443/a?x=1 HTTP/1.1" "Agent/1.0 (test)" AES128-SHA TLSv1.2'
)
NO_BACKEND = (
    '2024-01-01T09:10:00.000000Z shop 192.0.2.1:40001 - -1 -1 -1 504 0 0 0 '
    '"POST http://example.com:80/b HTTP/1.1" "-" - -'
)
BAD_HOUR = GOOD.replace("T09:", "T25:")
EMPTY_AGENT = GOOD.replace('"Agent/1.0 (test)"', '""')
SPACED_AGENT = GOOD.replace('"Agent/1.0 (test)"', '"A  b (c; d)"')
DASH_STATUS = GOOD.replace(" 200 200 ", " 200 - ")
# Deliberately broken lines, made up for the test.
BAD = [
    "",
    "   ",
    GOOD[:80],
    GOOD.replace('"Agent/1.0 (test)"', '"Agent "quoted" x"'),
    "#rotated lb-n00",
    GOOD.replace(" 200 200 ", " - 200 "),
]


def _raw(spark, lines):
    return spark.createDataFrame([("f.log", i, s) for i, s in enumerate(lines, start=1)], "log_file string, line_no bigint, line string")


def test_valid_lines_are_typed(spark):
    lines = [GOOD, NO_BACKEND, BAD_HOUR, EMPTY_AGENT, SPACED_AGENT, DASH_STATUS]
    rows = A.parse_access_log(_raw(spark, lines)).orderBy("line_no").collect()
    assert len(rows) == 6
    g = rows[0]
    assert g.ts == dt.datetime(2024, 1, 1, 9, 0, 0, 250000)
    assert (g.client_ip, g.client_port, g.backend_ip, g.backend_port) == ("192.0.2.1", 40000, "10.0.0.1", 80)
    assert (g.request_time, g.backend_time, g.balancer_status, g.backend_status) == (0.00002, 0.03, 200, 200)
    assert (g.received_bytes, g.sent_bytes) == (0, 512)
    assert (g.verb, g.url, g.protocol, g.user_agent) == ("GET", "https://example.com:443/a?x=1", "HTTP/1.1", "Agent/1.0 (test)")
    assert (g.ssl_cipher, g.ssl_protocol) == ("AES128-SHA", "TLSv1.2")
    n = rows[1]
    assert (n.backend_ip, n.backend_port, n.backend_time, n.user_agent, n.ssl_cipher, n.ssl_protocol) == (None, None, -1.0, None, None, None)
    assert rows[2].ts is None and rows[2].ts_text.startswith("2024-01-01T25")
    assert rows[3].user_agent == ""
    assert rows[4].user_agent == "A  b (c; d)"
    assert rows[5].backend_status is None


def test_bad_lines_are_quarantined(spark):
    raw = _raw(spark, [GOOD] + BAD)
    assert A.parse_access_log(raw).count() == 1
    assert [r.line_no for r in A.bad_access_log_lines(raw).orderBy("line_no").collect()] == list(range(2, 2 + len(BAD)))


def test_summary_counts(spark, scratch_dir):
    raw = _raw(spark, [GOOD, GOOD, BAD_HOUR, ""])
    path = os.path.join(scratch_dir, "saved")
    A.write_parsed_access_log(raw, path)
    r = A.access_log_summary_of(spark.read.parquet(path), raw).first()
    assert (r.lines, r.valid_lines, r.invalid_lines, r.null_ts_lines, r.distinct_lines, r.clients) == (4, 3, 1, 1, 3, 1)
    assert r.sent_bytes == 3 * 512


def test_saved_table_is_built_once_and_reused(spark, scratch_dir):
    path = os.path.join(scratch_dir, "parsed")
    builds = []

    def build(p):
        builds.append(p)
        A.write_parsed_access_log(_raw(spark, [GOOD, NO_BACKEND] + BAD), p)

    first = materialize_once(spark, path, build)
    again = materialize_once(spark, path, build)
    assert len(builds) == 1 and builds[0].startswith(os.path.join(path, "versions"))
    assert first.where(F.col("layout") == "valid").count() == 2
    assert again.where(F.col("layout") == "invalid").count() == len(BAD)


def test_pointer_to_a_missing_version_fails_loudly(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dangling")
    spark.createDataFrame([("20990101T000000000000-gone",)], "value string").write.text(os.path.join(path, "pointers", "p"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        materialize_once(spark, path, lambda p: pytest.fail("must not rebuild over an existing pointer"))


def test_abandoned_build_is_left_alone_and_rebuilt(spark, scratch_dir):
    path = os.path.join(scratch_dir, "abandoned")
    os.makedirs(os.path.join(path, "versions", "deadbeef", "_temporary"))
    os.makedirs(os.path.join(path, "pointers", "half", "_temporary"))
    builds = []

    def build(p):
        builds.append(p)
        A.write_parsed_access_log(_raw(spark, [GOOD]), p)

    assert materialize_once(spark, path, build).count() == 1
    assert len(builds) == 1
    assert os.path.isdir(os.path.join(path, "versions", "deadbeef"))


def test_refresh_builds_a_new_version_that_later_reads_use(spark, scratch_dir):
    path = os.path.join(scratch_dir, "refreshed")

    def build_from(lines):
        return lambda p: A.write_parsed_access_log(_raw(spark, lines), p)

    assert materialize_once(spark, path, build_from([GOOD])).count() == 1
    assert materialize_once(spark, path, build_from([GOOD, GOOD, NO_BACKEND]), refresh=True).count() == 3
    assert materialize_once(spark, path, lambda p: pytest.fail("must reuse")).count() == 3


def test_hourly_and_backend_reports(spark):
    raw = _raw(spark, [GOOD, NO_BACKEND, BAD_HOUR])
    hits = A.parse_access_log(raw)
    hours = [(r.hour, r.hits, r.clients, r.errors_5xx) for r in A.hits_per_hour_of(hits).collect()]
    assert hours == [(dt.datetime(2024, 1, 1, 9), 2, 1, 1)]
    rates = {r.backend_ip: (r.hits, r.errors_5xx, r.error_rate) for r in A.backend_error_rate_of(hits).collect()}
    assert rates == {"10.0.0.1": (2, 0, 0.0), None: (1, 1, 1.0)}


def test_fail_mode_stops_on_a_bad_line_even_when_no_field_is_read(spark):
    raw = _raw(spark, [GOOD, GOOD[:50]])
    assert A.parse_access_log(_raw(spark, [GOOD]), on_error="fail").count() == 1
    with pytest.raises(Exception, match="f.log:2"):
        A.parse_access_log(raw, on_error="fail").select("log_file").collect()
    with pytest.raises(ValueError):
        A.parse_access_log(raw, on_error="skip")


def test_hours_and_days_are_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        late = GOOD.replace("2024-01-01T09:00:00.250000Z", "2024-01-01T23:30:00.000000Z")
        hits = A.parse_access_log(_raw(spark, [late]))
        hour = A.hits_per_hour_of(hits).first().hour
        day = A.approx_distinct_clients_per_day_of(hits).first().day
        delay = A.access_log_arrival_delay_of(hits.withColumn("log_file", F.lit("lb/2024/01/02/01.log"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hour == dt.datetime(2024, 1, 1, 23)
    assert day == dt.date(2024, 1, 1)
    assert delay.delay_hours == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_and_quarantine_cover_every_row_once(spark, scale):
    from tests.compare import data_dir

    base = data_dir(scale)
    raw = spark.read.parquet(os.path.join(base, "access_log.parquet")).select("log_file", "line_no")
    kept = A.access_log_ingest(spark, base).select("log_file", "line_no")
    bad = A.access_log_bad_lines(spark, base).select("log_file", "line_no")
    both = kept.unionByName(bad)
    assert both.count() == raw.count()
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0
