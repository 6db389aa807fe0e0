"""Real-estate listings: price statistics per bedroom count and location, a complete status grid
and relisted homes. Every row counts, exact copies and relistings included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import complete_grid, count_total_by_key
from quarry.sources.tables import read_table


def avg_price_by_bedrooms_of(houses: DataFrame) -> DataFrame:
    g = houses.groupBy("bedrooms").agg(F.avg("price").alias("avg_price"))
    return g.orderBy(F.col("bedrooms").asc_nulls_first())


def avg_unit_price_by_location_of(houses: DataFrame) -> DataFrame:
    """Plain mean of the stored price per square foot (not recomputed from price and size)."""
    g = houses.groupBy("location").agg(F.avg("price_sq_ft").alias("avg_price_sq_ft"))
    return g.orderBy(F.col("avg_price_sq_ft").asc_nulls_first(), F.col("location"))


def house_count_total_by_bedrooms_of(houses: DataFrame) -> DataFrame:
    return count_total_by_key(houses, ["bedrooms"], "price", "listings", "total_price")


def house_status_bedroom_grid_of(houses: DataFrame) -> DataFrame:
    """Listings for every (status, bedrooms) pair of values seen in the table, 0 when empty. Statuses
    come from all rows; bedroom counts only from non-null ones."""
    grid = complete_grid(houses, "bedrooms", "status", "listings")
    return grid.where(F.col("bedrooms").isNotNull()).select("status", "bedrooms", "listings")


def relisted_homes_of(houses: DataFrame) -> DataFrame:
    g = houses.groupBy("mls").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return g.where(F.col("rows") >= 2)


def stale_unit_prices_of(houses: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Listings whose stored price per square foot is off from price / size by more than
    ``tolerance`` (a cent by default): stale figures left behind by a price change. Rows lacking
    price, size or the stored figure, or with a zero size, cannot be checked and are left out."""
    checkable = houses.where(
        F.col("price").isNotNull() & F.col("price_sq_ft").isNotNull() & F.col("size").isNotNull() & (F.col("size") != 0)
    )
    recomputed = F.col("price") / F.col("size")
    return checkable.select(
        "mls", "location", "price", "size", "price_sq_ft", recomputed.alias("recomputed_price_sq_ft")
    ).where(F.abs(F.col("recomputed_price_sq_ft") - F.col("price_sq_ft")) > F.lit(tolerance))


# Weight, in homes, of the wider group's price level when a group has few homes of its own.
WIDER_GROUP_WEIGHT = 3


def house_price_estimates_of(houses: DataFrame) -> DataFrame:
    """What every home should cost: its size times the usual price per square foot of the other homes with its
    location and status, drawn towards that of its location and of all homes where these are few. A home
    without a size counts as usual for its bedrooms and bathrooms. The home's own price is taken out of every sum;
    the sums are of whole millionths of a logarithm, so nothing of it remains. Null where no other home has a price."""
    same = ["bedrooms", "bathrooms"]
    homes = houses.groupBy("mls").agg(
        F.avg("price").alias("mean_price"),
        *[F.coalesce(F.max(c), F.lit(-1)).alias(c) for c in same],
        *[F.coalesce(F.max(c), F.lit("")).alias(c) for c in ("location", "status")],
        F.max(F.when(F.col("size") > 0, F.ln("size"))).alias("log_size"),
    )
    usual = homes.groupBy(*same).agg(F.avg("log_size").alias("usual_size"))
    any_size = homes.agg(F.avg("log_size")).scalar()
    homes = homes.join(usual, same).withColumn("log_size", F.coalesce("log_size", "usual_size", any_size, F.lit(0.0)))
    priced = (F.col("mean_price") > 0) & (F.col("mean_price") < float("inf"))
    level = F.when(priced, F.round((F.ln("mean_price") - F.col("log_size")) * 1_000_000).cast("bigint"))
    homes = homes.withColumn("level", level)

    groups = homes.groupBy("location", "status").agg(F.coalesce(F.sum("level"), F.lit(0)).alias("total"), F.count("level").alias("n"))
    place = Window.partitionBy("location")
    places = groups.withColumn("place_total", F.sum("total").over(place)).withColumn("place_n", F.sum("n").over(place))
    own, one = F.coalesce("level", F.lit(0)), F.when(F.col("level").isNull(), 0).otherwise(1)
    everywhere = F.try_divide(groups.agg(F.sum("total")).scalar() - own, groups.agg(F.sum("n")).scalar() - one)
    drawn = lambda total, n, wider: (F.col(total) - own + wider * WIDER_GROUP_WEIGHT) / (F.col(n) - one + WIDER_GROUP_WEIGHT)
    usual_level = drawn("total", "n", drawn("place_total", "place_n", everywhere))
    estimate = F.exp(usual_level / 1_000_000 + F.col("log_size"))
    return homes.join(places, ["location", "status"]).select("mls", "mean_price", estimate.alias("estimated_price"))


def _houses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "houses")


def avg_price_by_bedrooms(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_price_by_bedrooms_of(_houses(spark, base_dir))


def avg_unit_price_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_unit_price_by_location_of(_houses(spark, base_dir))


def house_count_total_by_bedrooms(spark: SparkSession, base_dir: str) -> DataFrame:
    return house_count_total_by_bedrooms_of(_houses(spark, base_dir))


def house_status_bedroom_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return house_status_bedroom_grid_of(_houses(spark, base_dir))


def relisted_homes(spark: SparkSession, base_dir: str) -> DataFrame:
    return relisted_homes_of(_houses(spark, base_dir))


def house_price_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    return house_price_estimates_of(_houses(spark, base_dir))


def stale_unit_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return stale_unit_prices_of(_houses(spark, base_dir))


# Reference SQL (DuckDB dialect, tables as views).
AVG_PRICE_BY_BEDROOMS_SQL = "SELECT bedrooms, avg(price) AS avg_price FROM houses GROUP BY bedrooms ORDER BY bedrooms NULLS FIRST"
AVG_UNIT_PRICE_BY_LOCATION_SQL = """
SELECT location, avg(price_sq_ft) AS avg_price_sq_ft FROM houses GROUP BY location
ORDER BY avg_price_sq_ft NULLS FIRST, location
"""
HOUSE_COUNT_TOTAL_BY_BEDROOMS_SQL = (
    "SELECT bedrooms, count(price) AS listings, sum(price) AS total_price FROM houses GROUP BY bedrooms"
)
HOUSE_STATUS_BEDROOM_GRID_SQL = """
WITH s AS (SELECT DISTINCT status FROM houses),
     b AS (SELECT DISTINCT bedrooms FROM houses WHERE bedrooms IS NOT NULL),
     c AS (SELECT status, bedrooms, count(*) AS n FROM houses GROUP BY ALL)
SELECT s.status, b.bedrooms, coalesce(c.n, 0) AS listings
FROM s CROSS JOIN b LEFT JOIN c ON c.status = s.status AND c.bedrooms = b.bedrooms
"""
RELISTED_HOMES_SQL = """
SELECT mls, count(*) AS rows, count(DISTINCT price) AS distinct_prices, min(price) AS min_price, max(price) AS max_price
FROM houses GROUP BY mls HAVING count(*) >= 2
"""
STALE_UNIT_PRICES_SQL = """
SELECT mls, location, price, size, price_sq_ft, price / size AS recomputed_price_sq_ft
FROM houses
WHERE price IS NOT NULL AND price_sq_ft IS NOT NULL AND size IS NOT NULL AND size <> 0
  AND abs(price / size - price_sq_ft) > 0.01
"""
