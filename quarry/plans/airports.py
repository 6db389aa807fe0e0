"""Airport list: country filters, latitude threshold, per-country lists and counts, code quality."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import as_float32
from quarry.session import saved_path
from quarry.sources.files import write_lines
from quarry.sources.tables import read_table, table_path

HOME_COUNTRY = "United States"


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def airports_in_country_of(airports: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Airports whose country equals ``country`` exactly (case and spaces count; null never matches)."""
    return airports.where(F.col("country") == F.lit(country)).select("airport_id", "name", "city")


def airport_lines(df: DataFrame) -> DataFrame:
    """``name, city`` text per airport (a missing city leaves the field empty)."""
    return df.select(F.concat(F.col("name"), F.lit(", "), F.coalesce(F.col("city"), F.lit(""))).alias("value"))


def airports_above_latitude_of(airports: DataFrame, limit: float = 40.0) -> DataFrame:
    """Latitude compared as a 32-bit float, so 40.000001 (which rounds to 40) is not above 40."""
    return airports.where(as_float32("latitude") > F.lit(limit).cast("float")).select("airport_id", "name", "latitude")


def airports_outside_country_of(airports: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """All other airports; rows with a null country are kept."""
    return airports.where(~F.col("country").eqNullSafe(F.lit(country))).select("airport_id", "name", "country")


def airports_upper_country_of(airports: DataFrame) -> DataFrame:
    return airports.select("airport_id", "name", F.upper("country").alias("country_upper"))


def airports_by_country_of(airports: DataFrame) -> DataFrame:
    """Every name per country, sorted by code point, duplicates kept. The list is built by partial
    aggregation (per-task lists merged after the shuffle)."""
    return airports.groupBy("country").agg(F.sort_array(F.collect_list("name")).alias("names"))


def airport_counts_by_country_of(airports: DataFrame) -> DataFrame:
    return airports.groupBy("country").agg(
        F.count(F.lit(1)).alias("airports"), F.count_if(_present("iata")).alias("with_iata")
    )


def airports_missing_codes_of(airports: DataFrame) -> DataFrame:
    def missing(c: str):
        return F.col(c).isNull() | F.col(c).isin("", "\\N")

    return airports.agg(
        F.count(F.lit(1)).alias("airports"),
        F.count_if(~_present("iata")).alias("missing_iata"),
        F.count_if(missing("icao")).alias("missing_icao"),
        F.count_if(missing("timezone")).alias("missing_timezone"),
        F.count_if(F.col("latitude").isNull()).alias("null_latitude"),
    )


def airport_code_duplicates_of(airports: DataFrame) -> DataFrame:
    g = airports.where(_present("iata")).groupBy("iata").agg(
        F.count(F.lit(1)).alias("airports"), F.sort_array(F.collect_list("airport_id")).alias("airport_ids")
    )
    return g.where(F.col("airports") >= 2)


# ---------------------------------------------------------------------------------------------
# Jobs over the tables under base_dir.


def _airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "airports")


def airports_in_country(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Returns the airports and writes them as ``name, city`` lines into a new folder (under
    ``output_dir``, by default the reports area of the work folder)."""
    result = airports_in_country_of(_airports(spark, base_dir))
    root = output_dir or saved_path(spark, "reports", "airports_in_country", table_path(base_dir, "airports"))
    write_lines(airport_lines(result), F.col("value"), f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}")
    return result


def airports_above_latitude(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports_above_latitude_of(_airports(spark, base_dir))


def airports_outside_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports_outside_country_of(_airports(spark, base_dir))


def airports_upper_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports_upper_country_of(_airports(spark, base_dir))


def airports_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports_by_country_of(_airports(spark, base_dir))


def airport_counts_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return airport_counts_by_country_of(_airports(spark, base_dir))


def airports_missing_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports_missing_codes_of(_airports(spark, base_dir))


def airport_code_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return airport_code_duplicates_of(_airports(spark, base_dir))


# Reference SQL (DuckDB dialect, tables as views).
AIRPORTS_IN_COUNTRY_SQL = "SELECT airport_id, name, city FROM airports WHERE country = 'United States'"
AIRPORTS_ABOVE_LATITUDE_SQL = "SELECT airport_id, name, latitude FROM airports WHERE CAST(latitude AS FLOAT) > CAST(40 AS FLOAT)"
AIRPORTS_OUTSIDE_COUNTRY_SQL = (
    "SELECT airport_id, name, country FROM airports WHERE country IS DISTINCT FROM 'United States'"
)
AIRPORTS_BY_COUNTRY_SQL = "SELECT country, list_sort(list(name)) AS names FROM airports GROUP BY country"
AIRPORT_COUNTS_BY_COUNTRY_SQL = """
SELECT country, count(*) AS airports, count(*) FILTER (WHERE iata IS NOT NULL AND iata <> '') AS with_iata
FROM airports GROUP BY country
"""
AIRPORTS_MISSING_CODES_SQL = r"""
SELECT count(*) AS airports,
       count(*) FILTER (WHERE iata IS NULL OR iata = '') AS missing_iata,
       count(*) FILTER (WHERE icao IS NULL OR icao IN ('', '\N')) AS missing_icao,
       count(*) FILTER (WHERE timezone IS NULL OR timezone IN ('', '\N')) AS missing_timezone,
       count(*) FILTER (WHERE latitude IS NULL) AS null_latitude
FROM airports
"""
AIRPORT_CODE_DUPLICATES_SQL = """
SELECT iata, count(*) AS airports, list_sort(list(airport_id)) AS airport_ids
FROM airports WHERE iata IS NOT NULL AND iata <> '' GROUP BY iata HAVING count(*) >= 2
"""
