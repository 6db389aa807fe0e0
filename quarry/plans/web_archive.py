"""The web archive: what each page held at the time of every capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

NOT_MODIFIED = 304
SPAN_SECONDS = 3600  # captures are ordered within such stretches of time, which bounds what one much-captured page gives to a task


def web_capture_history_of(captures: DataFrame) -> DataFrame:
    """Every capture with the capture that holds the page's body at that time, and that body.

    A "not modified" capture holds none. It stands for the latest earlier full capture of the same URL that has the same
    entity tag or, if it names no tag, the same date of last modification; without one, source and body are null.
    All other captures are their own source.

    Full captures are known by URL and validator. The latest of each is found per hour and carried from hour to hour, so one
    page with most of the captures is spread over many tasks. Only bodies that a "not modified" capture stands for are shuffled."""
    # some servers mark a tag as weak only when they answer "not modified"
    captures = captures.withColumn("tag", F.regexp_replace("etag", r"\AW/", ""))
    unchanged = F.col("status").eqNullSafe(NOT_MODIFIED)
    own = captures.where(~unchanged).select("capture_id", "url", "captured_at", F.col("capture_id").alias("source_id"), "body")

    validator = lambda kind, value: F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"))
    full = captures.where("status = 200 and body is not null").withColumn("digest", F.sha2("body", 256))
    known = full.select(
        "url", "captured_at", F.struct("captured_at", "capture_id", "digest").alias("source"),
        F.explode(F.array(validator("tag", "tag"), validator("date", "last_modified"))).alias("validator"),
    ).where("validator.value is not null")
    asked = captures.where(unchanged).select(
        "url", "captured_at", "capture_id", F.when(F.col("tag").isNotNull(), validator("tag", "tag")).otherwise(validator("date", "last_modified")).alias("validator")
    )

    state = ["url", "kind", "value"]
    events = known.unionByName(asked, allowMissingColumns=True).select("*", "validator.*", F.floor(F.unix_seconds("captured_at") / SPAN_SECONDS).alias("span")).drop("validator")
    hours = events.groupBy(*state, "span").agg(F.max("source").alias("latest"))
    before = Window.partitionBy(*state).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*state, "span", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    earlier = Window.partitionBy(*state, "span").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    inside = events.withColumn("inside", F.max("source").over(earlier)).where("source is null")
    same = [inside[c].eqNullSafe(carried[c]) for c in [*state, "span"]]
    found = inside.join(carried, same, "left").withColumn("latest", F.coalesce("inside", "carried")).select(
        "capture_id", inside["url"], "captured_at", F.col("latest.capture_id").alias("source_id"), F.col("latest.digest").alias("digest")
    )

    # a capture that is stored twice may give its body only once
    bodies = full.select(F.col("capture_id").alias("source_id"), "digest", "body").dropDuplicates(["source_id", "digest"])
    stands_for = found.join(bodies, ["source_id", "digest"], "left")
    return own.unionByName(stands_for.drop("digest"))


def web_capture_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return web_capture_history_of(read_table(spark, base_dir, "web_captures"))


# Reference SQL (DuckDB dialect, tables as views): each "not modified" capture joined to all captures that it may stand for.
WEB_CAPTURE_HISTORY_SQL = """
WITH c AS (SELECT *, regexp_replace(etag, '^W/', '') AS tag, row_number() OVER () AS n FROM web_captures)
SELECT a.capture_id, a.url, a.captured_at,
       CASE WHEN a.status IS DISTINCT FROM 304 THEN a.capture_id ELSE b.capture_id END AS source_id,
       CASE WHEN a.status IS DISTINCT FROM 304 THEN a.body ELSE b.body END AS body
FROM c a LEFT JOIN c b ON a.status = 304 AND b.status = 200 AND b.body IS NOT NULL AND a.url = b.url AND b.captured_at < a.captured_at
     AND CASE WHEN a.tag IS NOT NULL THEN a.tag = b.tag ELSE a.last_modified = b.last_modified END
QUALIFY row_number() OVER (PARTITION BY a.n ORDER BY b.captured_at DESC NULLS LAST, b.capture_id DESC, sha256(b.body) DESC) = 1
"""
