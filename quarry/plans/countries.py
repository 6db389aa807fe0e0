"""Survey countries against airport countries: both sides are reduced to one row per country
before the join, so the join moves per-country figures instead of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

OUTPUT_COLUMNS = ["country", "respondents", "avg_salary", "airports"]
CHARACTERS_PER_ERROR = 5
GRAM = 2  # letters of the groups by which similar names meet


def survey_side(survey: DataFrame) -> DataFrame:
    return survey.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("respondents"), F.avg("salary_midpoint").alias("avg_salary")
    )


def airport_side(airports: DataFrame) -> DataFrame:
    return airports.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("airports"))


def country_join_of(survey: DataFrame, airports: DataFrame, how: str) -> DataFrame:
    """``how`` is inner, left, right or full; joining on the column name keeps one country column
    (the non-null one for a full join)."""
    return survey_side(survey).join(airport_side(airports), "country", how).select(*OUTPUT_COLUMNS)


def similar_names(names: DataFrame, others: DataFrame, characters_per_error: int = CHARACTERS_PER_ERROR) -> DataFrame:
    """Pairs ``name, other, errors`` of the distinct names in the only column of each table that differ in few letters: at most
    one inserted, dropped or replaced for every ``characters_per_error`` of the longer one. Capitals and spaces at the ends
    don't count.

    One error changes at most two of a name's letter pairs. So of the pairs of either name, taken in one order for all
    names, the first few must hold one that both have. Names meet on these alone, and rare pairs come first in the
    order, so few names meet in vain."""
    plain = lambda df: df.toDF("name").where("name is not null").distinct().withColumn("plain", F.lower(F.trim("name")))
    framed = F.concat(F.lit("\x01"), F.col("plain"), F.lit("\x01"))
    starts = F.sequence(F.lit(1), F.length("plain") + 1)
    grams = lambda df: df.withColumn("gram", F.explode(F.array_distinct(F.transform(starts, lambda i: F.substr(framed, i, F.lit(GRAM))))))
    left, right = grams(plain(names)), grams(plain(others))
    times = left.select("gram").union(right.select("gram")).groupBy("gram").agg(F.count("*").alias("times"))
    # a longer partner may allow an error more than the name's own length does
    needed = GRAM * F.floor(F.length("plain") / (characters_per_error - 1)) + 1
    rare_first = Window.partitionBy("name").orderBy("times", "gram")

    def first_grams(df: DataFrame, name: str) -> DataFrame:
        ranked = df.join(times, "gram").withColumn("place", F.row_number().over(rare_first)).where(F.col("place") <= needed)
        return ranked.select("gram", F.col("name").alias(name), F.col("plain").alias(f"{name}_plain"))

    met = first_grams(left, "name").join(first_grams(right, "other"), "gram").drop("gram").distinct()
    errors = F.levenshtein("name_plain", "other_plain")
    allowed = F.floor(F.greatest(F.length("name_plain"), F.length("other_plain")) / characters_per_error)
    return met.select("name", "other", errors.alias("errors"), allowed.alias("allowed")).where("errors <= allowed").drop("allowed")


def country_spelling_matches_of(survey: DataFrame, airports: DataFrame) -> DataFrame:
    """Pairs of country names of the two tables that agree or are spelt almost alike, with the rows of each."""
    count = lambda df, name, n: df.where("country is not null").groupBy(F.col("country").alias(name)).agg(F.count("*").alias(n))
    left, right = count(airports, "airport_country", "airports"), count(survey, "survey_country", "respondents")
    pairs = similar_names(left.select("airport_country"), right.select("survey_country")).toDF("airport_country", "survey_country", "errors")
    found = pairs.join(left, "airport_country").join(right, "survey_country")
    return found.select("airport_country", "survey_country", "errors", "airports", "respondents")


def country_spelling_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_spelling_matches_of(*_sides(spark, base_dir))


def _sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "survey_responses"), read_table(spark, base_dir, "airports")


def country_join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_join_of(*_sides(spark, base_dir), "inner")


def country_join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_join_of(*_sides(spark, base_dir), "left")


def country_join_right(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_join_of(*_sides(spark, base_dir), "right")


def country_join_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_join_of(*_sides(spark, base_dir), "full")


_SIDES_SQL = """
WITH s AS (SELECT country, count(*) AS respondents, avg(salary_midpoint) AS avg_salary
           FROM survey_responses WHERE country IS NOT NULL GROUP BY country),
     a AS (SELECT country, count(*) AS airports FROM airports WHERE country IS NOT NULL GROUP BY country)
"""
# Reference SQL (DuckDB dialect, tables as views).
COUNTRY_JOIN_INNER_SQL = _SIDES_SQL + "SELECT s.country, respondents, avg_salary, airports FROM s JOIN a ON s.country = a.country"
COUNTRY_JOIN_LEFT_SQL = _SIDES_SQL + "SELECT s.country, respondents, avg_salary, airports FROM s LEFT JOIN a ON s.country = a.country"
COUNTRY_JOIN_RIGHT_SQL = _SIDES_SQL + "SELECT a.country, respondents, avg_salary, airports FROM s RIGHT JOIN a ON s.country = a.country"
COUNTRY_JOIN_FULL_SQL = (
    _SIDES_SQL
    + "SELECT coalesce(s.country, a.country) AS country, respondents, avg_salary, airports FROM s FULL JOIN a ON s.country = a.country"
)
