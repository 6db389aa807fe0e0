"""Session rules on invented hits: gap boundaries at whole seconds, the gap-sum total, ties."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.windows import session_buckets, sessionize
from quarry.plans import sessions as S


def _hits(spark, rows):
    data = [
        ("f", i, client, dt.datetime.fromisoformat(ts), url) for i, (client, ts, url) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(data, "log_file string, line_no bigint, client_ip string, ts timestamp, url string")


EXAMPLE = [
    ("A", "2024-01-01 09:00:00", "/a"),
    ("A", "2024-01-01 09:10:00", "/b"),
    ("A", "2024-01-01 09:40:00", "/a"),
    ("A", "2024-01-01 09:45:00", "/a"),
    ("B", "2024-01-01 09:00:00", "/a"),
    ("C", "2024-01-01 09:00:00.900000", "/a"),
    ("C", "2024-01-01 09:30:00.100000", "/b"),
]


def test_session_table_from_buckets(spark):
    hits = _hits(spark, EXAMPLE)
    sessions = S.session_table_of(S.session_buckets_of(hits))
    durations = {r.session_id: r.total_session_time for r in S.session_durations_of(sessions).collect()}
    assert durations == {"A_0": 600, "A_1": 2100, "B_0": None, "C_0": None, "C_1": 1800}
    spans = {r.session_id: r.span_seconds for r in S.session_spans_of(sessions).collect()}
    assert spans == {"A_0": 600, "A_1": 300, "B_0": 0, "C_0": 0, "C_1": 0}
    avg = S.average_session_time_of(S.session_durations_of(sessions)).first()
    assert avg.avg_session_time == 1500 and avg.sessions == 3
    urls = {r.session_id: r.unique_urls for r in S.unique_urls_per_session_of(hits, S.session_buckets_of(hits)).collect()}
    assert urls == {"A_0": 2, "A_1": 1, "B_0": 1, "C_0": 1, "C_1": 1}


def test_per_hit_sessionize_matches_buckets(spark):
    hits = _hits(spark, EXAMPLE)
    rows = sessionize(hits, tiebreak=("log_file", "line_no")).orderBy("line_no").collect()
    assert [r.session_id for r in rows] == ["A_0", "A_0", "A_1", "A_1", "B_0", "C_0", "C_1"]
    assert [r.gap_seconds for r in rows] == [None, 600, 1800, 300, None, None, 1800]


def test_exactly_1800_seconds_opens_and_1799_does_not(spark):
    hits = _hits(
        spark,
        [
            ("A", "2024-01-01 00:00:00", "/"),
            ("A", "2024-01-01 00:29:59", "/"),
            ("A", "2024-01-01 00:59:59", "/"),
        ],
    )
    ids = [r.session_id for r in sessionize(hits, tiebreak=("line_no",)).orderBy("line_no").collect()]
    assert ids == ["A_0", "A_0", "A_1"]


def test_tied_hits_share_a_session_and_one_carries_the_gap(spark):
    hits = _hits(
        spark,
        [
            ("A", "2024-01-01 00:00:00", "/"),
            ("A", "2024-01-01 01:00:00", "/x"),
            ("A", "2024-01-01 01:00:00", "/y"),
            ("A", "2024-01-01 01:00:00", "/z"),
        ],
    )
    rows = sessionize(hits, tiebreak=("line_no",)).orderBy("line_no").collect()
    assert [r.session_id for r in rows] == ["A_0", "A_1", "A_1", "A_1"]
    assert [r.gap_seconds for r in rows] == [None, 3600, 0, 0]
    sessions = S.session_table_of(S.session_buckets_of(hits))
    totals = {r.session_id: r.total_session_time for r in S.session_durations_of(sessions).collect()}
    assert totals == {"A_0": None, "A_1": 3600}


def test_first_session_of_two_tied_hits_totals_zero(spark):
    hits = _hits(spark, [("A", "2024-01-01 00:00:00", "/"), ("A", "2024-01-01 00:00:00", "/")])
    sessions = S.session_table_of(S.session_buckets_of(hits))
    assert S.session_durations_of(sessions).first().total_session_time == 0


def test_long_session_across_many_buckets(spark):
    # one hit every 20 minutes for a day stays one session; then a 2-hour pause opens the next
    base = dt.datetime(2024, 1, 1)
    rows = [("N", (base + dt.timedelta(minutes=20 * i)).isoformat(sep=" "), "/") for i in range(72)]
    rows.append(("N", (base + dt.timedelta(minutes=20 * 71 + 120)).isoformat(sep=" "), "/"))
    hits = _hits(spark, rows)
    sessions = S.session_table_of(S.session_buckets_of(hits)).orderBy("session_no").collect()
    assert [(r.session_no, r.hits, r.total_session_time) for r in sessions] == [(0, 72, 71 * 1200), (1, 1, 7200)]
    per_hit = sessionize(hits, tiebreak=("line_no",)).groupBy("session_id").agg(F.sum("gap_seconds")).collect()
    assert sorted((r[0], r[1]) for r in per_hit) == [("N_0", 71 * 1200), ("N_1", 7200)]


def test_bucket_width_is_capped_at_the_gap(spark):
    hits = _hits(spark, [("A", "2024-01-01 00:00:00", "/"), ("A", "2024-01-01 00:40:00", "/")])
    rows = session_buckets(hits, gap_seconds=1800, bucket_seconds=7200).orderBy("_bucket").collect()
    assert [r.session_no for r in rows] == [0, 1]


def test_most_engaged_breaks_ties_by_session_id(spark):
    durations = spark.createDataFrame(
        [("b_0", "b", 5), ("a_0", "a", 5), ("c_0", "c", None), ("d_0", "d", 7)],
        "session_id string, client_ip string, total_session_time bigint",
    )
    rows = S.most_engaged_sessions_of(durations, k=10).collect()
    assert [(r.rank, r.session_id) for r in rows] == [(1, "d_0"), (2, "a_0"), (3, "b_0")]
