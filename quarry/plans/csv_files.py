"""Raw CSV files of the survey, airport and house tables: typed tables, malformed records set apart, and a
profile of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.session import saved_path
from quarry.sources.files import input_stamp, materialize_once, read_typed_csv

# Columns of each file in order.
SCHEMAS = {
    "survey_responses": "respondent_id bigint, collector string, country string, un_subregion string, so_region string, "
    "age_range string, age_midpoint double, gender string, self_identification string, occupation string, "
    "occupation_group string, experience_range string, experience_midpoint double, salary_range string, "
    "salary_midpoint double, tech_do string",
    "airports": "airport_id bigint, name string, city string, country string, iata string, icao string, latitude double, "
    "longitude double, altitude int, utc_offset double, dst string, timezone string",
    "houses": "mls bigint, location string, price double, bedrooms int, bathrooms int, size int, price_sq_ft double, status string",
}
WITHOUT_HEADER = {"airports"}


def load_csv(spark: SparkSession, source: str, path: str) -> DataFrame:
    """The records of a CSV file as a saved typed table, parsed anew when the file has changed. A malformed
    record has its text in ``malformed_text``."""
    records = read_typed_csv(spark, path, SCHEMAS[source], header=source not in WITHOUT_HEADER)
    saved = saved_path(spark, "tables", f"csv-{source}-1", path, input_stamp(spark, path))
    return materialize_once(spark, saved, lambda target: records.write.parquet(target), schema=records.schema)


def malformed_records(tables: dict[str, DataFrame]) -> DataFrame:
    """Source and text of every malformed record."""
    apart = [t.where("malformed_text IS NOT NULL").select(F.lit(source).alias("source"), "malformed_text") for source, t in tables.items()]
    return reduce(DataFrame.unionAll, apart)


def column_profile_of(records: DataFrame) -> DataFrame:
    """Figures of every column. Equal values are counted together first, so a frequent value costs no more
    than a rare one."""
    columns = [c for c in records.schema if c.name != "malformed_text"]
    good = F.col("malformed_text").isNull()
    cells = []
    for c in columns:
        text = isinstance(c.dataType, StringType)
        value = F.col(c.name) if text else F.col(c.name) + F.lit(0).cast(c.dataType)  # one zero, without a sign
        cells.append(F.struct(
            F.lit(c.name).alias("column_name"),
            F.when(good & (value.cast("string") != ""), value.cast("string")).alias("value"),
            F.when(good, F.lit(None) if text else value).cast("double").alias("number"),
            F.lit(text).alias("text"),
        ))
    values = records.select(good.alias("good"), F.inline(F.array(*cells))).groupBy("column_name", "text", "good", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("number").alias("total")
    )
    missing = F.col("good") & F.col("value").isNull()
    count = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    figures = values.groupBy("column_name").agg(
        count(F.col("good")).alias("records"),
        count(~F.col("good")).alias("malformed"),
        count(missing).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.when(F.bool_or("text"), F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0))).alias("chars"),
        F.sum("total").alias("total"),
    )
    names = records.sparkSession.createDataFrame([(c.name, isinstance(c.dataType, StringType)) for c in columns], "column_name string, text boolean")
    whole = names.join(figures, "column_name", "left").fillna(0, ["records", "malformed", "missing", "distinct_values"])
    return whole.withColumn("chars", F.when(F.col("text"), F.coalesce("chars", F.lit(0)))).drop("text")


def csv_files_profile(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Loads each source's CSV file and profiles its columns. ``paths`` has the path for each source."""
    profiles = [column_profile_of(load_csv(spark, source, path)).select(F.lit(source).alias("source"), "*") for source, path in paths.items()]
    return reduce(DataFrame.unionAll, profiles)
