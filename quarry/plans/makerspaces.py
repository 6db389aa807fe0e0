"""Makerspaces per region under three postcode-matching rules, which give different answers:

* exact: the outward code (text before the first space, untrimmed) equals a postcode key;
* shortest prefix: the shortest prefix of the whitespace-stripped postcode that is a key;
* starts-with: a left join to every postcode row whose code plus a space starts the postcode.

The first two read a last-row-wins map of postcode to region; the third joins the raw rows, so a
repeated code multiplies matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import first_token, strip_ascii_whitespace
from quarry.operators.lookups import exact_lookup, lookup_table, shortest_prefix_lookup, starts_with_matches
from quarry.sources.tables import read_table

MISS = "Unknown"


def postcode_region_map_of(areas: DataFrame) -> DataFrame:
    """One region per postcode, from the row with the greatest line number; null region -> ''."""
    return lookup_table(areas, "postcode", "region", "line_no")


def exact_regions(spaces: DataFrame, region_map: DataFrame, default: str = MISS) -> DataFrame:
    """Makerspaces with a non-empty postcode and their exact-lookup region."""
    present = spaces.where(F.col("postcode").isNotNull() & (F.col("postcode") != ""))
    return exact_lookup(present, first_token("postcode"), region_map, "postcode", "region", default, "region")


def prefix_regions(spaces: DataFrame, region_map: DataFrame, default: str = MISS) -> DataFrame:
    """Every makerspace and the region of the shortest prefix of its whitespace-stripped postcode."""
    return shortest_prefix_lookup(
        spaces, "space_id", strip_ascii_whitespace("postcode"), region_map, "postcode", "region", default, "region"
    )


def makerspaces_by_region_exact_of(spaces: DataFrame, areas: DataFrame) -> DataFrame:
    regions = exact_regions(spaces, postcode_region_map_of(areas))
    return regions.groupBy("region").agg(F.count(F.lit(1)).alias("makerspaces"))


def makerspaces_by_region_prefix_of(spaces: DataFrame, areas: DataFrame) -> DataFrame:
    regions = prefix_regions(spaces, postcode_region_map_of(areas))
    return regions.groupBy("region").agg(F.count(F.lit(1)).alias("makerspaces"))


def makerspaces_by_region_startswith_of(spaces: DataFrame, areas: DataFrame) -> DataFrame:
    """Left-join semantics without a theta join: matched rows come from an equi-join on the texts
    before each space of the postcode; each makerspace without any match adds one null-region row."""
    keyed = spaces.select("space_id", "postcode")
    matches = starts_with_matches(keyed, F.col("postcode"), areas.select(F.col("postcode").alias("_area"), "region"), "_area")
    matched_rows = matches.groupBy("region").agg(F.count(F.lit(1)).alias("makerspaces"))
    unmatched = keyed.join(matches.select("space_id").distinct(), "space_id", "left_anti")
    unmatched_rows = unmatched.agg(F.count(F.lit(1)).alias("makerspaces")).select(
        F.lit(None).cast("string").alias("region"), "makerspaces"
    )
    both = matched_rows.unionByName(unmatched_rows)
    return both.groupBy("region").agg(F.sum("makerspaces").cast("bigint").alias("makerspaces")).where(
        F.col("makerspaces") > 0
    )


def makerspace_region_disagreements_of(spaces: DataFrame, areas: DataFrame) -> DataFrame:
    region_map = postcode_region_map_of(areas)
    exact = exact_regions(spaces, region_map).select("space_id", "postcode", F.col("region").alias("region_exact"))
    present = spaces.where(F.col("postcode").isNotNull() & (F.col("postcode") != ""))
    prefix = prefix_regions(present, region_map).select("space_id", F.col("region").alias("region_prefix"))
    both = exact.join(prefix, "space_id")
    return both.where(F.col("region_exact") != F.col("region_prefix")).select(
        "space_id", "postcode", "region_exact", "region_prefix"
    )


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "makerspaces"), read_table(spark, base_dir, "postcode_areas")


def postcode_region_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return postcode_region_map_of(read_table(spark, base_dir, "postcode_areas"))


def makerspaces_by_region_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return makerspaces_by_region_exact_of(*_tables(spark, base_dir))


def makerspaces_by_region_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    return makerspaces_by_region_prefix_of(*_tables(spark, base_dir))


def makerspaces_by_region_startswith(spark: SparkSession, base_dir: str) -> DataFrame:
    return makerspaces_by_region_startswith_of(*_tables(spark, base_dir))


def makerspace_region_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    return makerspace_region_disagreements_of(*_tables(spark, base_dir))


# Reference SQL (DuckDB dialect, tables as views). The prefix rule is stated as a brute-force
# LIKE-free comparison over every key, independent of the exploded-prefix plan.
_MAP_SQL = """
WITH m AS (SELECT postcode, coalesce(arg_max(region, line_no), '') AS region
           FROM (SELECT postcode, coalesce(region, '') AS region, line_no FROM postcode_areas) GROUP BY postcode)
"""
POSTCODE_REGION_MAP_SQL = _MAP_SQL + "SELECT postcode, region FROM m"
_EXACT_SQL = """
, e AS (SELECT s.space_id, s.postcode, coalesce(m.region, 'Unknown') AS region
        FROM makerspaces s LEFT JOIN m ON m.postcode = split_part(s.postcode, ' ', 1)
        WHERE s.postcode IS NOT NULL AND s.postcode <> '')
"""
_PREFIX_SQL = r"""
, c AS (SELECT space_id, postcode, regexp_replace(coalesce(postcode, ''), '[ \t\n\x0B\f\r]', '', 'g') AS code FROM makerspaces)
, p AS (SELECT c.space_id, c.postcode, coalesce(arg_min(m.region, length(m.postcode)), 'Unknown') AS region
        FROM c LEFT JOIN m ON length(c.code) > 0 AND left(c.code, length(m.postcode)) = m.postcode
        GROUP BY c.space_id, c.postcode)
"""
MAKERSPACES_BY_REGION_EXACT_SQL = _MAP_SQL + _EXACT_SQL + "SELECT region, count(*) AS makerspaces FROM e GROUP BY region"
MAKERSPACES_BY_REGION_PREFIX_SQL = _MAP_SQL + _PREFIX_SQL + "SELECT region, count(*) AS makerspaces FROM p GROUP BY region"
MAKERSPACES_BY_REGION_STARTSWITH_SQL = """
SELECT a.region, count(*) AS makerspaces
FROM makerspaces s LEFT JOIN postcode_areas a ON starts_with(s.postcode, a.postcode || ' ')
GROUP BY a.region
"""
MAKERSPACE_REGION_DISAGREEMENTS_SQL = (
    _MAP_SQL
    + _EXACT_SQL
    + _PREFIX_SQL
    + """SELECT e.space_id, e.postcode, e.region AS region_exact, p.region AS region_prefix
FROM e JOIN p ON e.space_id = p.space_id WHERE e.region <> p.region"""
)
