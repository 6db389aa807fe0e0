"""Integer tokens, per-line folds and survey buckets on invented rows."""

import math

from quarry.functions.numeric import plain_double_text
from quarry.plans import numbers, survey


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_id bigint, line string")


def test_sum_product_difference(spark):
    df = _lines(spark, ["1\t2\t 3", "n/a 1,024 7.5 0x1F ١٢", "", "+5 -99999999999\t", "12a 4"])
    total = numbers.sum_numbers_in_text_of(df).first()
    assert (total.total, total.integers, total.bad_tokens) == (1 + 2 + 3 + 5 - 99999999999 + 4, 6, 6)
    product = {r.line_id: r.product for r in numbers.numbers_product_of(df).collect()}
    assert product == {1: 6.0, 2: None, 3: None, 4: 5.0 * -99999999999, 5: 4.0}
    diff = {r.line_id: r.difference for r in numbers.numbers_ordered_difference_of(df).collect()}
    assert diff == {1: -4, 2: None, 3: None, 4: 5 + 99999999999, 5: 4}


def test_product_overflows_to_infinity(spark):
    df = _lines(spark, [" ".join(["99999999999999999"] * 20)])
    assert math.isinf(numbers.numbers_product_of(df).first().product)


def test_salary_buckets(spark):
    df = spark.createDataFrame(
        [(35000.0,), (30000.0,), (25000.0,), (39999.0,), (-25000.0,), (None,)], "salary_midpoint double"
    )
    trunc = [(r.salary_bucket, r.responses) for r in survey.salary_histogram_of(df, "truncate").collect()]
    assert trunc == [(None, 1), (-20000, 1), (20000, 4)]
    near = [(r.salary_bucket, r.responses) for r in survey.salary_histogram_of(df, "nearest").collect()]
    assert near == [(None, 1), (-20000, 1), (20000, 1), (40000, 3)]


def test_plain_double_text(spark):
    df = spark.createDataFrame([(145000.0,), (44.5,), (12345678.0,), (1.5e7,), (None,)], "x double")
    assert [r[0] for r in df.select(plain_double_text("x")).collect()] == ["145000.0", "44.5", "12345678.0", "15000000.0", None]


def test_quality_report_renders_nulls_as_empty(spark):
    df = spark.createDataFrame([(1, "Canada", 1.5), (2, None, None)], "respondent_id bigint, country string, salary_midpoint double")
    r = survey.survey_quality_report_of(df).first()
    assert (r.canada_rows, r.total_rows, r.missing_salary) == (1, 2, 1)
    assert r.bytes_processed == len("1,Canada,1.5") + len("2,,")
