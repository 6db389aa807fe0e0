"""Page steps and peak rates on a few made-up log lines."""

from quarry.plans import visitors
from quarry.plans.access_log import parse_with_layout
from quarry.streaming.access_log_stream import RAW_SCHEMA


def _requests(spark, hits):
    # made-up log lines
    lines = [
        (f"f{i // 3}", i, f'2024-01-01T{time}Z shop {client}:1 - 0.1 -1 -1 200 0 0 1 "GET {url} HTTP/1.1" "Agent" - -')
        for i, (time, client, url) in enumerate(hits)
    ]
    return visitors.unique_requests_of(parse_with_layout(spark.createDataFrame([*lines, ("f9", 1, lines[0][2]), ("f9", 2, "")], RAW_SCHEMA)))


def test_steps_between_pages(spark):
    hits = [("09:00:00", "a", "/x?q=1"), ("09:20:00", "a", "/x"), ("09:20:00", "a", "/y"), ("10:00:00", "a", "/y"), ("09:00:10", "b", "/x")]
    rows = visitors.page_transitions_of(_requests(spark, hits)).collect()
    assert {(r.from_page, r.to_page): (r.transitions, r.sessions) for r in rows} == {
        (None, "/x"): (2, 2), ("/x", "/x"): (1, 1), ("/x", "/y"): (1, 1), ("/y", None): (2, 2), (None, "/y"): (1, 1), ("/x", None): (1, 1),
    }


def test_busiest_minute_starts_at_any_time(spark):
    hits = [("09:00:50", "a", "/"), ("09:01:10", "a", "/"), ("09:01:50", "a", "/"), ("09:00:00", "b", "/"), ("09:00:00", "b", "/2")]
    rows = visitors.client_peak_rate_of(_requests(spark, hits)).selectExpr("*", "date_format(peak_start, 'HH:mm:ss') as at").collect()
    assert {r.client_ip: (r.hits, r.peak_hits, r["at"]) for r in rows} == {"a": (3, 2, "09:00:50"), "b": (2, 2, "09:00:00")}
