"""Physical plan checks: the jobs stay in the JVM, prune columns, push filters and shuffle as little
as their semantics require."""

import pytest

from quarry.plans import access_log, airports, makerspaces, prose, sessions, survey
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        access_log.status_code_counts, sessions.session_durations, sessions.sessionize_hits,
        prose.word_count_regex, makerspaces.makerspaces_by_region_prefix, survey.survey_quality_report,
    ],
)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filter_is_pushed_and_columns_pruned(spark):
    plan = _plan(survey.survey_country_rows(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Afghanistan)]" in plan
    assert "tech_do" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_session_tables_read_the_log_once(spark):
    plan = _plan(sessions.session_durations(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1


def test_postcode_dimension_is_broadcast(spark):
    plan = _plan(makerspaces.makerspaces_by_region_exact(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan


def test_top_words_per_document_limits_before_the_shuffle(spark):
    plan = _plan(prose.top_words_per_document(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_upper_case_is_unicode_full_mapping(spark):
    df = spark.createDataFrame([(1, "x", "Côte d'Ivoire"), (2, "y", "straße"), (3, "z", None)], "airport_id bigint, name string, country string")
    got = [r.country_upper for r in airports.airports_upper_country_of(df).orderBy("airport_id").collect()]
    assert got == ["Côte d'Ivoire".upper(), "straße".upper(), None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upper_case_matches_python_on_the_whole_table(spark, scale):
    rows = airports.airports_upper_country(spark, data_dir(scale)).collect()
    countries = {r.airport_id: r.country for r in spark.read.parquet(f"{data_dir(scale)}/airports.parquet").collect()}
    assert len(rows) == len(countries)
    for r in rows:
        c = countries[r.airport_id]
        assert r.country_upper == (None if c is None else c.upper())


@pytest.mark.parametrize("job", [makerspaces.makerspaces_by_region_startswith, makerspaces.makerspaces_by_region_exact])
def test_postcode_matching_is_a_hash_join(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_session_hits_are_combined_before_the_first_shuffle(spark):
    plan = _plan(sessions.session_durations(spark, data_dir("sf0.01")))
    scan_side = plan.split("FileScan parquet")[0].splitlines()[-6:]
    assert any("HashAggregate" in line and "partial_" in line for line in scan_side)
