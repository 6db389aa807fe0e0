"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir


def durable(df: DataFrame) -> DataFrame:
    """Checkpoints ``df`` in the cluster's shared checkpoint folder and cuts its lineage there."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph whose links are the two columns of ``links``.

    Returns ``node, root`` for every node with a link to another node; ``root`` is the smallest node
    reachable. Self links, repeated links and links in both directions are harmless; rows with a null
    end are ignored; an empty table gives an empty result. Every step moves only links, each at most
    once per end, and the driver sees one count and one digest per step."""
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("_two"))
    links = durable(links.where("_two").select("a", "b").distinct())
    before, now = None, _digest(links)
    while now[0] and now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = durable(small.union(least).distinct())
        before, now = now, _digest(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
