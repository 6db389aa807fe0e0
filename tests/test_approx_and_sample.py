"""Approximate answers within their stated error, and the sample's properties."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import access_log as A
from quarry.plans import server_logs as SL
from quarry.plans import survey as SV
from quarry.sources.tables import read_table
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_clients_per_day_within_5_percent(spark, scale):
    base = data_dir(scale)
    hits = A.access_log_hits(spark, base)
    timed = hits.where(F.col("ts").isNotNull())
    exact = {r.day: r.n for r in timed.groupBy(F.to_date("ts").alias("day")).agg(F.count_distinct("client_ip").alias("n")).collect()}
    for r in A.approx_distinct_clients_per_day(spark, base).collect():
        assert abs(r.clients_estimate - exact[r.day]) <= 0.05 * exact[r.day]


def _rank_ok(values, q, got, slack):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(rank - q * n) <= slack for rank in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backend_quantiles_rank_error(spark, scale):
    base = data_dir(scale)
    hits = A.access_log_hits(spark, base).where(F.col("backend_ip").isNotNull() & (F.col("backend_time") >= 0))
    groups = {r.backend_ip: r.v for r in hits.groupBy("backend_ip").agg(F.collect_list("backend_time").alias("v")).collect()}
    for r in A.approx_backend_time_quantiles(spark, base).collect():
        values = groups[r.backend_ip]
        assert r.hits == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, q, got, max(1.0, 0.01 * len(values)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_salary_median_rank_error(spark, scale):
    base = data_dir(scale)
    sv = read_table(spark, base, "survey_responses").where(F.col("country").isNotNull())
    groups = {r.country: [x for x in r.v] for r in sv.groupBy("country").agg(F.collect_list("salary_midpoint").alias("v")).collect()}
    for r in SV.approx_salary_median_by_country(spark, base).collect():
        values = groups[r.country]
        assert r.salaries == len(values)
        if not values:
            assert r.median_salary is None
        else:
            assert _rank_ok(values, 0.5, r.median_salary, max(1.0, 0.01 * len(values)))


def test_sample_with_replacement(spark):
    base = data_dir("sf0.01")
    merged = SL.merged_server_lines(spark, base)
    n = merged.count()
    sample = SL.sample_merged_logs(spark, base)
    rows = sample.collect()
    assert abs(len(rows) - 0.1 * n) <= 5 * math.sqrt(0.1 * n)
    assert sample.subtract(merged).count() == 0
    assert all(r.line != SL.SERVER_LOG_HEADER for r in rows)
    assert sorted(rows) == sorted(SL.sample_merged_logs(spark, base).collect())
