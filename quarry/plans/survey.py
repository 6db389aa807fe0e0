"""Developer survey: typed records, filters, counts, salary statistics and histograms, and a one-pass
data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import bucket_nearest, bucket_truncate, plain_double_text
from quarry.functions.text import byte_length
from quarry.sources.tables import read_table

RECORD_COLUMNS = ["respondent_id", "country", "occupation", "age_midpoint", "salary_midpoint"]
SALARY_BUCKET_WIDTH = 20000


def survey_typed_records_of(survey: DataFrame) -> DataFrame:
    return survey.select("respondent_id", "country", "age_midpoint", "occupation", "salary_midpoint")


def survey_country_rows_of(survey: DataFrame, country: str = "Afghanistan") -> DataFrame:
    return survey.where(F.col("country") == F.lit(country)).select(*RECORD_COLUMNS)


def survey_occupation_counts_of(survey: DataFrame) -> DataFrame:
    return survey.groupBy("occupation").agg(F.count(F.lit(1)).alias("responses"))


def survey_under_20_of(survey: DataFrame) -> DataFrame:
    return survey.where(F.col("age_midpoint") < 20).select(*RECORD_COLUMNS)


def survey_by_salary_desc_of(survey: DataFrame) -> DataFrame:
    return survey.select(*RECORD_COLUMNS).orderBy(F.col("salary_midpoint").desc_nulls_last(), F.col("respondent_id"))


def survey_avg_salary_by_country_of(survey: DataFrame) -> DataFrame:
    """Countries whose salaries are all null are kept with a null mean."""
    return survey.groupBy("country").agg(F.avg("salary_midpoint").alias("avg_salary"))


def salary_histogram_of(survey: DataFrame, mode: str = "truncate", width: int = SALARY_BUCKET_WIDTH) -> DataFrame:
    """Responses per salary bucket, null bucket included, ordered by bucket (null first).
    ``mode='truncate'`` truncates toward zero; ``mode='nearest'`` rounds halves up."""
    if mode == "truncate":
        bucket = bucket_truncate("salary_midpoint", width)
    elif mode == "nearest":
        bucket = bucket_nearest("salary_midpoint", width)
    else:
        raise ValueError(f"unknown bucket mode {mode!r}")
    g = survey.groupBy(bucket.alias("salary_bucket")).agg(F.count(F.lit(1)).alias("responses"))
    return g.orderBy(F.col("salary_bucket").asc_nulls_first())


def survey_csv_line(survey: DataFrame) -> F.Column:
    """The row as a CSV line: all columns in table order, comma-joined, null as empty, no quoting,
    doubles in plain decimal."""
    parts = []
    for field in survey.schema.fields:
        c = F.col(field.name)
        text = plain_double_text(c) if field.dataType.typeName() in ("double", "float") else c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *parts)


def survey_quality_report_of(survey: DataFrame, country: str = "Canada") -> DataFrame:
    """Counters over every row in one aggregation, so a retried task cannot count a row twice."""
    return survey.agg(
        F.count_if(F.col("country") == F.lit(country)).alias("canada_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("salary_midpoint").isNull()).alias("missing_salary"),
        F.sum(byte_length(survey_csv_line(survey))).cast("bigint").alias("bytes_processed"),
    )


def approx_salary_median_by_country_of(survey: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based median per country: rank error at most salaries/accuracy."""
    return survey.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count("salary_midpoint").alias("salaries"),
        F.percentile_approx("salary_midpoint", 0.5, accuracy).alias("median_salary"),
    )


def survey_technology_pairs_of(survey: DataFrame) -> DataFrame:
    """Technologies that responses name together. ``lift`` is how many times more often they do than if
    the two were named independently of each other."""
    names = F.array_distinct(F.transform(F.split("tech_do", ";"), lambda name: F.trim(name)))
    named = survey.select(F.array_sort(F.array_remove(names, "")).alias("names")).where(F.size("names") > 0)
    single = named.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    later = named.select("names", F.posexplode("names").alias("at", "technology_a"))
    later = later.select("technology_a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("technology_b"))
    pairs = later.groupBy("technology_a", "technology_b").agg(F.count(F.lit(1)).alias("respondents"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("name").alias(f"technology_{side}"), F.col("n").alias(f"respondents_{side}")), f"technology_{side}")
    responses = named.agg(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col("respondents") * responses / (F.col("respondents_a").cast("double") * F.col("respondents_b"))
    return pairs.select("technology_a", "technology_b", "respondents", "respondents_a", "respondents_b", lift.alias("lift"))


def _survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "survey_responses")


def survey_typed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_typed_records_of(_survey(spark, base_dir))


def survey_country_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_country_rows_of(_survey(spark, base_dir))


def survey_occupation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_occupation_counts_of(_survey(spark, base_dir))


def survey_under_20(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_under_20_of(_survey(spark, base_dir))


def survey_by_salary_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_by_salary_desc_of(_survey(spark, base_dir))


def survey_avg_salary_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_avg_salary_by_country_of(_survey(spark, base_dir))


def salary_histogram_truncated(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_histogram_of(_survey(spark, base_dir), "truncate")


def salary_histogram_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_histogram_of(_survey(spark, base_dir), "nearest")


def survey_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_quality_report_of(_survey(spark, base_dir))


def approx_salary_median_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_salary_median_by_country_of(_survey(spark, base_dir))


def survey_technology_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_technology_pairs_of(_survey(spark, base_dir))


# Reference SQL (DuckDB dialect, tables as views).
_RECORDS = "respondent_id, country, occupation, age_midpoint, salary_midpoint"
SURVEY_TYPED_RECORDS_SQL = "SELECT respondent_id, country, age_midpoint, occupation, salary_midpoint FROM survey_responses"
SURVEY_COUNTRY_ROWS_SQL = f"SELECT {_RECORDS} FROM survey_responses WHERE country = 'Afghanistan'"
SURVEY_OCCUPATION_COUNTS_SQL = "SELECT occupation, count(*) AS responses FROM survey_responses GROUP BY occupation"
SURVEY_UNDER_20_SQL = f"SELECT {_RECORDS} FROM survey_responses WHERE age_midpoint < 20"
SURVEY_BY_SALARY_DESC_SQL = f"SELECT {_RECORDS} FROM survey_responses ORDER BY salary_midpoint DESC NULLS LAST, respondent_id"
SURVEY_AVG_SALARY_BY_COUNTRY_SQL = "SELECT country, avg(salary_midpoint) AS avg_salary FROM survey_responses GROUP BY country"
SALARY_HISTOGRAM_TRUNCATED_SQL = """
SELECT CAST(trunc(salary_midpoint / 20000) * 20000 AS INTEGER) AS salary_bucket, count(*) AS responses
FROM survey_responses GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
SALARY_HISTOGRAM_NEAREST_SQL = """
SELECT CAST(floor(salary_midpoint / 20000 + 0.5) * 20000 AS BIGINT) AS salary_bucket, count(*) AS responses
FROM survey_responses GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
SURVEY_QUALITY_REPORT_SQL = """
SELECT count(*) FILTER (WHERE country = 'Canada') AS canada_rows,
       count(*) AS total_rows,
       count(*) FILTER (WHERE salary_midpoint IS NULL) AS missing_salary,
       CAST(sum(octet_length(encode(concat_ws(',',
           coalesce(CAST(respondent_id AS VARCHAR), ''), coalesce(collector, ''), coalesce(country, ''),
           coalesce(un_subregion, ''), coalesce(so_region, ''), coalesce(age_range, ''),
           coalesce(CAST(age_midpoint AS VARCHAR), ''), coalesce(gender, ''), coalesce(self_identification, ''),
           coalesce(occupation, ''), coalesce(occupation_group, ''), coalesce(experience_range, ''),
           coalesce(CAST(experience_midpoint AS VARCHAR), ''), coalesce(salary_range, ''),
           coalesce(CAST(salary_midpoint AS VARCHAR), ''), coalesce(tech_do, ''))))) AS BIGINT) AS bytes_processed
FROM survey_responses
"""
SURVEY_TECHNOLOGY_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT id, trim(name, ' ') AS name
           FROM (SELECT row_number() OVER () AS id, unnest(string_split(tech_do, ';')) AS name FROM survey_responses)
           WHERE trim(name, ' ') <> ''),
c AS (SELECT name, count(*) AS n FROM t GROUP BY name)
SELECT a.name AS technology_a, b.name AS technology_b, count(*) AS respondents, any_value(ca.n) AS respondents_a,
       any_value(cb.n) AS respondents_b, count(*) * (SELECT count(DISTINCT id) FROM t) / (any_value(ca.n) * any_value(cb.n)) AS lift
FROM t a JOIN t b ON a.id = b.id AND a.name < b.name JOIN c ca ON ca.name = a.name JOIN c cb ON cb.name = b.name GROUP BY 1, 2
"""
