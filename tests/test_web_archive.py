"""Bodies behind "not modified" captures, on made-up captures."""

import datetime as dt

from quarry.plans.web_archive import web_capture_history_of

SCHEMA = "capture_id bigint, url string, captured_at timestamp, status int, etag string, last_modified string, body string"


def at(hours):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def sources(spark, rows):
    found = web_capture_history_of(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted((r.capture_id, r.source_id, r.body) for r in found)


def test_which_capture_a_revisit_stands_for(spark):
    rows = [
        (1, "/a", at(0), 200, '"x"', "Mon", "first"),
        (2, "/a", at(1), 200, 'W/"y"', "Tue", "second"),
        (3, "/a", at(90), 304, 'W/"x"', "Tue", None),  # the tag decides, not the date; found hours earlier
        (4, "/a", at(91), 304, None, "Tue", None),
        (5, "/a", at(91), 304, '"X"', "Mon", None),  # no such tag
        (6, "/a", at(91), 304, None, None, None),
        (7, "/A", at(91), 304, '"x"', None, None),  # another page
        (8, "/a", at(0), 304, '"x"', None, None),  # as late as the full capture, not later
        (9, "/a", at(92), 200, '"x"', None, None),  # no body to stand for, but its own source
        (10, "/a", at(93), 500, '"x"', None, "error"),
        (11, "/a", at(94), None, '"x"', None, "no status"),
        (12, "/a", at(95), 304, '"x"', None, None),
        (13, "/a", at(95.1), 200, '"x"', None, ""),
        (14, "/a", at(95.2), 304, '"x"', None, None),  # the latest of the same hour; an empty body is one
    ]
    assert sources(spark, rows) == [
        (1, 1, "first"), (2, 2, "second"), (3, 1, "first"), (4, 2, "second"), (5, None, None), (6, None, None), (7, None, None), (8, None, None),
        (9, 9, None), (10, 10, "error"), (11, 11, "no status"), (12, 1, "first"), (13, 13, ""), (14, 13, ""),
    ]


def test_ties_and_captures_stored_twice(spark):
    full = [(2, "/a", at(0), 200, '"x"', None, "two"), (5, "/a", at(0), 200, '"x"', None, "five")] * 2
    again = [(9, "/a", at(1), 304, '"x"', None, None)] * 3
    assert sources(spark, full + again) == [(2, 2, "two")] * 2 + [(5, 5, "five")] * 2 + [(9, 5, "five")] * 3


def test_no_captures(spark):
    assert sources(spark, []) == []
