"""The files that jobs write beside their result, on small made-up tables."""

import glob
import os

from quarry.plans import airports, prose, sessions


def _lines(spark, folder):
    (run,) = glob.glob(os.path.join(folder, "run-*"))
    parts = sorted(glob.glob(os.path.join(run, "part-*")))
    return [line.rstrip("\n") for part in parts for line in open(part, encoding="utf-8")]


def test_airports_of_a_country_are_written_as_lines(spark, scratch_dir):
    rows = [(1, "Big, Field", "Northtown", "United States"), (2, "Pampa", "Sur", "Peru"), (3, "Old Strip", "Weston", "United States")]
    table = spark.createDataFrame(rows, "airport_id bigint, name string, city string, country string")
    table.write.parquet(os.path.join(scratch_dir, "airports.parquet"))
    out = os.path.join(scratch_dir, "out")
    airports.airports_in_country(spark, scratch_dir, out)
    assert sorted(_lines(spark, out)) == ["Big, Field, Northtown", "Old Strip, Weston"]


def test_alphabetical_word_counts_are_written_in_order(spark, scratch_dir):
    table = spark.createDataFrame([(1, 1, "pear fig pear"), (1, 2, "apple, fig; pear")], "doc_id bigint, line_no int, line string")
    table.write.parquet(os.path.join(scratch_dir, "text_lines.parquet"))
    out = os.path.join(scratch_dir, "out")
    prose.word_count_alphabetical(spark, scratch_dir, out)
    assert _lines(spark, out) == ["('apple', 1)", "('fig', 2)", "('pear', 3)"]


def test_session_report_writes_urls_and_longest_sessions(spark, scratch_dir):
    hit = lambda time, client, url: (
        f"2024-01-01T{time}.000000Z shop {client}:40000 10.0.0.1:80 0.1 0.2 0.3 200 200 0 100 "
        f'"GET https://example.com:443{url} HTTP/1.1" "Agent/1.0 (test)" - -'
    )
    hits = [hit("09:00:00", "192.0.2.1", "/a"), hit("09:10:00", "192.0.2.1", "/b"), hit("09:00:00", "192.0.2.2", "/a"), hit("09:00:05", "192.0.2.2", "/a")]
    table = spark.createDataFrame([("00.log", n, line) for n, line in enumerate(hits, 1)], "log_file string, line_no bigint, line string")
    table.write.parquet(os.path.join(scratch_dir, "access_log.parquet"))
    out = os.path.join(scratch_dir, "out")
    summary = sessions.weblog_session_report(spark, scratch_dir, out).first()
    assert tuple(summary) == (302.5, 2, 2, 4)
    (run,) = glob.glob(os.path.join(out, "run-*"))
    urls = spark.read.parquet(os.path.join(run, "unique_urls_per_session")).collect()
    assert {r.session_id: r.unique_urls for r in urls} == {"192.0.2.1_0": 2, "192.0.2.2_0": 1}
    longest = spark.read.parquet(os.path.join(run, "most_engaged_sessions")).orderBy("rank").collect()
    assert [(r.session_id, r.total_session_time) for r in longest] == [("192.0.2.1_0", 600), ("192.0.2.2_0", 5)]
