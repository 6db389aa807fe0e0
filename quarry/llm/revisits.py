"""Web-archive revisits: which earlier response a "304 Not Modified" capture stands for.

A revisit record holds headers but no body. It is joined as of its own time to the latest earlier full
response of the same canonical URL, confirmed by the validators, and completed with that response's
body and headers, updated by those that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.graph import durable

# Headers of a 304 response that replace those of the stored response.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
SPAN = "day"


def canonical_url(url: Column) -> Column:
    """The URL with scheme and host in lower case, without fragment, default port or empty path."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    origin = F.lower(F.regexp_extract(url, "^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substr(url, F.length(origin) + 1)
    origin = F.regexp_replace(F.regexp_replace(origin, "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    return F.concat(origin, F.when((rest == "") | rest.startswith("?"), F.concat(F.lit("/"), rest)).otherwise(rest))


def header(headers: Column, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Completes the revisits of ``record_id`` (unique), ``kind`` (``response`` or ``revisit``), ``url``, ``captured``
    (timestamp), ``headers`` (map with lower-case names) and ``body``; other columns and kinds are left out.

    One row per revisit: ``record_id, url`` (canonical)``, captured, response_id, outcome, headers, body``. The outcome
    is ``resolved``; ``changed`` if the entity tags differ or, where either has none, the last-modified dates;
    ``unconfirmed`` if there is no validator to compare; or ``missing`` if no full response is earlier.
    Only ``resolved`` rows have a body and merged headers, the others keep their own headers. Records
    without URL or time are ``missing``. Of responses at one time the largest ``record_id`` counts.

    The latest response is first found per URL and day, then carried from day to day, so the
    captures of a much-visited URL are spread over many tasks. Bodies move once, in the last join."""
    known = records.where("kind in ('response', 'revisit')").withColumn("url", canonical_url(F.col("url")))
    slim = durable(
        known.select("record_id", "kind", "url", "captured", F.date_trunc(SPAN, "captured").alias("span"))
    )
    own = F.when(F.col("kind") == "response", F.struct("captured", "record_id"))
    spans = slim.where("url is not null and captured is not null").groupBy("url", "span").agg(F.max(own).alias("latest"))
    before = Window.partitionBy("url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("url", "span", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    earlier = Window.partitionBy("url", "span").orderBy("captured").rangeBetween(Window.unboundedPreceding, -1)
    micros = slim.withColumn("captured", F.unix_micros("captured"))
    inside = micros.withColumn("inside", F.max(F.when(F.col("kind") == "response", F.struct("captured", "record_id"))).over(earlier))
    matched = inside.where("kind = 'revisit'").join(carried, ["url", "span"], "left")
    matched = matched.select("record_id", F.coalesce("inside.record_id", "carried.record_id").alias("response_id"))

    revisits = known.where("kind = 'revisit'").select("record_id", "url", "captured", "headers")
    responses = records.where("kind = 'response'").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body"
    )
    joined = revisits.join(matched, "record_id").join(responses, "response_id", "left")
    tag = lambda h: F.regexp_replace(header(h, "etag"), "^W/", "")
    tags = tag(F.col("headers")) == tag(F.col("stored"))
    dates = header(F.col("headers"), "last-modified") == header(F.col("stored"), "last-modified")
    outcome = (
        F.when(F.col("response_id").isNull(), "missing")
        .when(F.coalesce(tags, dates).isNull(), "unconfirmed")
        .when(F.coalesce(tags, dates), "resolved")
        .otherwise("changed")
    )
    updates = F.map_filter("headers", lambda name, _: name.isin(UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    done = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured",
        "response_id",
        "outcome",
        F.when(done, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(done, F.col("body")).alias("body"),
    )
