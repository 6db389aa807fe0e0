"""Sessionization against a plain Python version of the rules, on random hits with ties, exact
1,800-second gaps and fractional seconds."""

import datetime as dt
import math
import random
from collections import defaultdict

from quarry.operators.windows import sessionize
from quarry.plans import sessions as S

GAP = 1800


def _brute_force(hits):
    """hits: (line_no, client, ts). Returns per-hit (gap, session_id) and per-session totals."""
    by_client = defaultdict(list)
    for line_no, client, ts in hits:
        by_client[client].append((ts, line_no))
    per_hit, totals = {}, defaultdict(list)
    for client, rows in by_client.items():
        rows.sort()
        secs = [math.floor(ts.timestamp()) for ts, _ in rows]
        opens_at = []
        gaps = []
        for i, s in enumerate(secs):
            g = None if i == 0 else s - secs[i - 1]
            gaps.append(g)
            opens_at.append(g is not None and g >= GAP)
        for i, (ts, line_no) in enumerate(rows):
            n = sum(1 for j in range(len(rows)) if opens_at[j] and rows[j][0] <= ts)
            sid = f"{client}_{n}"
            per_hit[line_no] = (gaps[i], sid)
            totals[sid].append(gaps[i])
    session_totals = {sid: (None if all(g is None for g in gs) else sum(g for g in gs if g is not None)) for sid, gs in totals.items()}
    return per_hit, session_totals


def _random_hits(seed, clients=60, max_hits=40):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    hits, line_no = [], 0
    for c in range(clients):
        t = base + dt.timedelta(seconds=rnd.randint(0, 86400))
        for _ in range(rnd.randint(1, max_hits)):
            step = rnd.choice([0, 0, 1, 59, 299, 300, 1799, 1800, 1801, 3600, rnd.uniform(0, 4000)])
            t = t + dt.timedelta(seconds=step, microseconds=rnd.choice([0, 100000, 900000]))
            line_no += 1
            hits.append((line_no, f"10.0.0.{c}", t))
    rnd.shuffle(hits)
    return hits


def test_random_hits_match_brute_force(spark):
    hits = _random_hits(11)
    df = spark.createDataFrame(
        [("f", n, c, ts.replace(tzinfo=None), "/") for n, c, ts in hits],
        "log_file string, line_no bigint, client_ip string, ts timestamp, url string",
    )
    per_hit, totals = _brute_force(hits)
    got = {r.line_no: (r.gap_seconds, r.session_id) for r in sessionize(df, tiebreak=("log_file", "line_no")).collect()}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in per_hit.items()}
    # the gap of tied hits goes to the first in (log_file, line_no) order; compare gaps per client and second
    def gap_sums(m):
        out = defaultdict(int)
        for n, c, ts in hits:
            g = m[n][0]
            out[(c, math.floor(ts.timestamp()))] += 0 if g is None else g
        return out
    assert gap_sums(got) == gap_sums(per_hit)
    got_totals = {r.session_id: r.total_session_time for r in S.session_durations_of(S.session_table_of(S.session_buckets_of(df))).collect()}
    assert got_totals == totals


def test_one_busy_client_matches_python(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 2)
    t, rows = base, []
    for n in range(20000):
        step = rnd.choice([0, 0, 0.2, 1, 3, 30, 120]) if rnd.random() < 0.995 else rnd.choice([1800, 1799, 5000])
        t = t + dt.timedelta(seconds=step)
        rows.append(("f", n + 1, "100.64.0.1", t, "/"))
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, client_ip string, ts timestamp, url string")

    secs = [math.floor((r[3] - dt.datetime(1970, 1, 1)).total_seconds()) for r in rows]
    session, sessions = 0, defaultdict(list)
    for i, s in enumerate(secs):
        if i and s - secs[i - 1] >= GAP:
            session += 1
        sessions[f"100.64.0.1_{session}"].append(None if i == 0 else s - secs[i - 1])
    want = {sid: (None if all(g is None for g in gs) else sum(g for g in gs if g is not None)) for sid, gs in sessions.items()}

    got = {r.session_id: r.total_session_time for r in S.session_durations_of(S.session_table_of(S.session_buckets_of(df))).collect()}
    assert got == want
    per_hit = sessionize(df, tiebreak=("log_file", "line_no")).groupBy("session_id").agg({"gap_seconds": "sum"}).collect()
    assert {r[0]: r[1] for r in per_hit} == want
