"""Raw log files to session figures: read the files, build the saved parsed table once, sessionize
and report, all on invented lines (addresses from documentation ranges, made up for the test)."""

import os

from pyspark.sql import functions as F

from quarry.plans import access_log as A
from quarry.plans import sessions as S
from quarry.sources.files import materialize_once, read_log_files


def _line(ts, client, url):
    return (
        f"{ts} shop {client}:40000 10.0.0.1:80 0.1 0.2 0.3 200 200 0 100 "
        f'"GET https://example.com:443{url} HTTP/1.1" "Agent/1.0 (test)" AES128-SHA TLSv1.2'
    )


def test_raw_files_to_session_report(spark, scratch_dir):
    logs = os.path.join(scratch_dir, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "09.log"), "w") as fh:
        fh.write(_line("2024-01-01T09:00:00.000000Z", "192.0.2.1", "/a") + "\n")
        fh.write(_line("2024-01-01T09:10:00.000000Z", "192.0.2.1", "/b") + "\n")
        fh.write("broken line\n")
        fh.write(_line("2024-01-01T09:00:00.000000Z", "192.0.2.2", "/a") + "\n")
    with open(os.path.join(logs, "10.log"), "w") as fh:
        # shipped in the next hour's file, and out of time order within it
        fh.write(_line("2024-01-01T09:45:00.000000Z", "192.0.2.1", "/a") + "\n")
        fh.write(_line("2024-01-01T09:40:00.000000Z", "192.0.2.1", "/a") + "\n")

    raw = read_log_files(spark, logs)
    saved = materialize_once(spark, os.path.join(scratch_dir, "parsed"), lambda p: A.write_parsed_access_log(raw, p))
    hits = saved.where(F.col("layout") == "valid").select(*A.PARSED_COLUMNS)
    bad = saved.where(F.col("layout") == "invalid").select("log_file", "line_no", "line").collect()
    assert [(os.path.basename(r.log_file), r.line_no, r.line) for r in bad] == [("09.log", 3, "broken line")]

    sessions = S.session_table_of(S.session_buckets_of(hits))
    totals = {r.session_id: r.total_session_time for r in S.session_durations_of(sessions).collect()}
    assert totals == {"192.0.2.1_0": 600, "192.0.2.1_1": 2100, "192.0.2.2_0": None}
    avg = S.average_session_time_of(S.session_durations_of(sessions)).first()
    assert (avg.avg_session_time, avg.sessions) == (1350.0, 2)
    urls = {r.session_id: r.unique_urls for r in S.unique_urls_per_session_of(hits, S.session_buckets_of(hits)).collect()}
    assert urls == {"192.0.2.1_0": 2, "192.0.2.1_1": 1, "192.0.2.2_0": 1}
    top = [(r.rank, r.session_id) for r in S.most_engaged_sessions_of(S.session_durations_of(sessions)).collect()]
    assert top == [(1, "192.0.2.1_1"), (2, "192.0.2.1_0")]
