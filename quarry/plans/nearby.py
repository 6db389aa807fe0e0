"""Nearest neighbours on the globe, through cells that are widened until enough neighbours are in reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
NEIGHBOURS = 3
LEVELS = range(0, 14)  # cells of level n are cubes with an edge of 2 / 2^n earth radii
CROWD = 64  # places in the fullest cell that a search begins with, if there are levels so fine


def _distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), F.lit(2))
    square = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    # rounded to a micrometre, so that equal distances compare as equal
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0)))), 9)


def nearest_places(places: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest other places of each place: ``id, rank, nearest_id, distance_km``. ``places`` has a unique ``id``, ``latitude`` and
    ``longitude`` in degrees; those out of range or null are left out. Of equally near places the lower id comes first.

    Places are points in space, in cubes. Whoever has enough neighbours no further off than a cube's edge has found them
    in the cubes around its own; the others search again in cubes twice as wide. They are then so sparse that a
    round compares each place with few others, however crowded some areas are. Space has neither date line nor poles.
    Of places at the same point only the first few by id can be anyone's neighbours, so the rest only ask."""
    work_dir(places.sparkSession)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = places.where("latitude between -90 and 90 and longitude between -180 and 180").select("id", "latitude", "longitude", *(c.alias(a) for a, c in axes.items())).checkpoint()
    same_point = Window.partitionBy("latitude", "longitude").orderBy("id")
    targets = points.withColumn("nth", F.row_number().over(same_point)).where(F.col("nth") <= neighbours + 1).drop("nth").checkpoint()

    cell = lambda level: [F.floor((F.col(a) + 1) * 2.0**level / 2).alias(f"cell_{a}") for a in axes]
    cells = ["cell_x", "cell_y", "cell_z"]
    by_level = F.explode(F.array(*(F.struct(F.lit(n).alias("level"), *cell(n)) for n in LEVELS))).alias("c")
    crowds = targets.select(by_level).select("c.*").groupBy("level", *cells).count().groupBy("level").agg(F.max("count").alias("most"))
    crowded = [r.level for r in crowds.where(F.col("most") > CROWD).collect()]
    level = min(max(crowded, default=LEVELS[0] - 1) + 1, LEVELS[-1])

    around = [F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c) for c in cells]
    asking, answers = points, []
    while True:
        edge_km = 2 * EARTH_RADIUS_KM * 2.0**-level  # a way over the ground is longer than the straight one
        found = targets.select(F.col("id").alias("nearest_id"), F.col("latitude").alias("other_lat"), F.col("longitude").alias("other_lon"), *cell(level))
        asked = asking.select("id", "latitude", "longitude", *cell(level))
        for c, near in zip(cells, around):
            asked = asked.select(*(k for k in asked.columns if k != c), near)
        pairs = asked.join(found, cells).where("id <> nearest_id")
        pairs = pairs.select("id", "nearest_id", _distance_km(F.col("latitude"), F.col("longitude"), F.col("other_lat"), F.col("other_lon")).alias("distance_km"))
        nearest = Window.partitionBy("id").orderBy("distance_km", "nearest_id")
        ranked = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
        if level == LEVELS[0]:
            answers.append(ranked)
            break
        ranked = ranked.checkpoint()
        done = ranked.where((F.col("rank") == neighbours) & (F.col("distance_km") <= edge_km)).select("id")
        answers.append(ranked.join(done, "id", "left_semi"))
        asking = asking.join(done, "id", "left_anti").checkpoint()
        if asking.isEmpty():
            break
        level -= 1
    whole = answers[0]
    for part in answers[1:]:
        whole = whole.unionByName(part)
    return whole.select("id", "rank", "nearest_id", "distance_km")


def nearest_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three nearest other airports of every airport."""
    airports = read_table(spark, base_dir, "airports").withColumnRenamed("airport_id", "id")
    return nearest_places(airports).withColumnRenamed("id", "airport_id")


# Reference SQL (DuckDB dialect, tables as views): every airport against every other.
NEAREST_AIRPORTS_SQL = """
WITH a AS (SELECT airport_id AS id, radians(latitude) AS lat, radians(longitude) AS lon FROM airports
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT a.id AS airport_id, b.id AS nearest_id, round(2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2
             + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))), 9) AS distance_km FROM a JOIN a b ON a.id <> b.id)
SELECT airport_id, CAST(row_number() OVER (PARTITION BY airport_id ORDER BY distance_km, nearest_id) AS INTEGER) AS rank, nearest_id, distance_km
FROM d QUALIFY rank <= 3
"""
