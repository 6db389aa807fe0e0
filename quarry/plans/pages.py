"""The shop's pages as its visitors and its log show them: kinds of pages, paths that many visitors take, and the pages that
visitors are most sure to reach."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.windows import sessionize
from quarry.plans.access_log import access_log_hits, saved_access_log
from quarry.plans.visitors import page_transitions, unique_requests_of
from quarry.session import work_dir

KIND_TEXTS = 20  # different texts at one place of an address, above which the place varies
PATH_PAGES = 3
PATH_SHARE = 0.01
PATH_SESSIONS = 10
FIRST_LENGTH = 8  # pages of the longest paths looked for at first
FOLLOW = 0.85  # share of visitors who take a usual step next; the others go to any page
RANK_ERROR = 0.0005


def requests_by_page_kind_of(hits: DataFrame, most_texts: int = KIND_TEXTS) -> DataFrame:
    """Requests and distinct addresses per kind of page. In a kind, the parts of the path between slashes that vary are ``*``:
    those where more than ``most_texts`` texts follow the same beginning.

    Kinds are built from the left, one part a round. Paths that have become the same are added up after each round, so the
    table shrinks as soon as product numbers and the like are gone. A beginning with few different rests is finished at
    once, as nothing in them can vary enough; long addresses thus take no more rounds than others."""
    path = F.regexp_replace(F.regexp_extract("url", r"\A[^?#]*", 0), r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    urls = hits.groupBy("url").agg(F.count("*").alias("hits"))
    # every part is led by a slash here, also the first
    left = urls.groupBy(F.lit("").alias("kind"), F.concat(F.lit("/"), path).alias("rest")).agg(F.sum("hits").alias("hits"), F.count("*").alias("urls"))
    sums = [F.sum("hits").alias("hits"), F.sum("urls").alias("urls")]
    finished = []
    while True:
        left = left.withColumn("part", F.regexp_extract("rest", r"\A/?[^/]*", 0)).checkpoint()
        going_on = left.where("rest <> ''")
        rests = going_on.groupBy("kind", "part").agg(F.count("*").alias("rests"))
        kinds = rests.groupBy("kind").agg(F.count("*").alias("texts"), F.sum("rests").alias("rests"))
        judged = going_on.join(kinds, "kind").checkpoint()
        few = F.col("rests") <= most_texts
        finished += [left.where("rest = ''").select("kind", "hits", "urls"), judged.where(few).select(F.concat("kind", "rest").alias("kind"), "hits", "urls")]
        if judged.where(~few).isEmpty():
            break
        text = F.when(F.col("texts") > most_texts, "/*").otherwise(F.col("part"))
        rest = F.substr("rest", F.length("part") + 1)
        left = judged.where(~few).groupBy(F.concat("kind", text).alias("kind"), rest.alias("rest")).agg(*sums)
    whole = finished[0]
    for part in finished[1:]:
        whole = whole.union(part)
    return whole.groupBy(F.substr("kind", F.lit(2)).alias("kind")).agg(*sums)


def shortened(visits: Iterator[int], length: int, pages: int) -> list[int]:
    """The shortest stretch of ``visits`` found that contains the same paths of up to ``length`` pages, in order but with gaps.

    For each visit, the least length of a path that can't end before it is known from the left, and likewise from the
    right. If they add up to more than ``length`` + 1, other visits serve every path that this one could serve."""
    kept, reach = [], np.ones(pages, np.int64)
    for page in visits:
        own = int(reach[page])
        if own <= length:
            kept.append((page, own))
            reach[page] = own + 1
            np.minimum(reach, own + 1, out=reach)
    out, reach = [], np.ones(pages, np.int64)
    for page, before in reversed(kept):
        own = int(reach[page])
        if own + before <= length + 1:
            out.append(page)
            reach[page] = own + 1
            np.minimum(reach, own + 1, out=reach)
    return out[::-1]


def page_visits(ordered: DataFrame, pages: list[str], length: int) -> DataFrame:
    """One row per session: its visits of ``pages`` as numbers, shortened to what paths of up to ``length`` pages need. Hits of one
    page directly after one another are one visit. ``ordered`` has the ``session_id, page`` of all hits, those of a session one
    after the other in one partition. They are streamed, so a session of any length takes little memory."""
    number = {page: i for i, page in enumerate(pages)}

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        session, last, own, done = None, None, [], []
        for batch in batches:
            for this, page in zip(*(batch.column(i).to_pylist() for i in range(2))):
                if this != session:
                    done.append(shortened(own, length, len(number)))
                    session, last, own = this, None, []
                if page != last and page in number:
                    own.append(number[page])
                    if len(own) >= 10_000:
                        own = shortened(own, length, len(number))
                last = page
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.list_(pa.int32()))], ["visits"])
            done = []
        yield pa.RecordBatch.from_arrays([pa.array([shortened(own, length, len(number))], pa.list_(pa.int32()))], ["visits"])

    return ordered.select("session_id", "page").mapInArrow(visits, "visits array<int>").where("size(visits) > 0")


def frequent_page_paths_of(requests: DataFrame, share: float = PATH_SHARE, sessions: int = PATH_SESSIONS, pages: int = PATH_PAGES) -> DataFrame:
    """Paths of at least ``pages`` pages, in order but with any others between, that at least ``share`` of all sessions and at
    least ``sessions`` of them contain.

    Only pages that so many sessions visit can be part of such a path; they are few, whatever the size of the log."""
    hits = sessionize(requests.withColumn("page", F.substring_index("url", "?", 1)), tiebreak=("log_file", "line_no"))
    order = ["session_id", "ts", "log_file", "line_no"]
    hits = hits.select(*order, "page").repartition("session_id").sortWithinPartitions(*order).checkpoint()
    total = hits.agg(F.count_distinct("session_id")).first()[0]
    least = max(sessions, ceil(round(total * share, 6)))
    by_page = hits.groupBy("page").agg(F.count_distinct("session_id").alias("n")).where(F.col("n") >= least)
    known = sorted(r.page for r in by_page.select("page").collect())
    names, length = F.array(*map(F.lit, known)), FIRST_LENGTH
    while known:
        visits = page_visits(hits, known, length).select(F.transform("visits", lambda v: F.array(v)).alias("sequence")).checkpoint()
        # the share is a little lower than meant, so that rounding loses no path
        miner = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(1, visits.count())), maxPatternLength=length)
        found = miner.findFrequentSequentialPatterns(visits).where(F.col("freq") >= least).checkpoint()
        if found.where(F.size("sequence") == length).isEmpty():
            path = F.transform(F.flatten("sequence"), lambda v: F.get(names, v))
            return found.where(F.size("sequence") >= pages).select(path.alias("path"), F.col("freq").alias("sessions"))
        length *= 2
    return requests.sparkSession.createDataFrame([], "path array<string>, sessions bigint")


def page_importance_of(steps: DataFrame, follow: float = FOLLOW, error: float = RANK_ERROR) -> DataFrame:
    """How likely a visitor is on each page who, again and again, takes one of the steps usual there (in the share ``follow``, 0 or
    more and less than 1) or else goes to any page. From a page that no step leaves, visitors go to any page.

    ``steps`` are those of ``page_transitions_of``; entries and exits only name pages. Each round moves the scores along the steps.
    A round leaves at most ``follow`` of the distance to the solution, so the last change bounds what is missing: rounds end
    when that is within the share ``error`` of even the smallest score. Pages are numbered once, and rounds shuffle numbers only."""
    named = steps.select(F.explode(F.array("from_page", "to_page")).alias("page")).where("page is not null").distinct()
    pages = named.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    total = pages.count()
    if not total:
        return pages.select("page", F.lit(0.0).alias("score"))
    number = lambda page, name: pages.select(F.col("page").alias(page), F.col("id").alias(name))
    between = steps.where("from_page is not null and to_page is not null").join(number("from_page", "source"), "from_page").join(number("to_page", "target"), "to_page")
    left = between.groupBy("source").agg(F.sum("transitions").alias("all_steps")).checkpoint()
    links = between.join(left, "source").select("source", "target", (F.col("transitions") / F.col("all_steps")).alias("share")).checkpoint()

    start = pages.join(left, pages["id"] == left["source"], "left").select("id", F.col("source").isNull().alias("last"), F.lit(1 / total).alias("score"))
    scores = start.checkpoint()
    ending = scores.where("last").count() / total
    while True:
        moved = links.join(scores, links["source"] == scores["id"]).groupBy("target").agg(F.sum(F.col("share") * F.col("score")).alias("moved"))
        new = (1 - follow) / total + follow * (F.coalesce("moved", F.lit(0.0)) + ending / total)
        scores = scores.join(moved, scores["id"] == moved["target"], "left").select("id", "last", F.col("score").alias("before"), new.alias("score")).checkpoint()
        change, least, ending = scores.agg(
            F.sum(F.abs(F.col("score") - F.col("before"))), F.min("score"), F.sum(F.when(F.col("last"), F.col("score")).otherwise(0.0))
        ).first()
        if change * follow / (1 - follow) <= error * least:
            return pages.join(scores, "id").select("page", "score")


def requests_by_page_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    work_dir(spark)
    return requests_by_page_kind_of(access_log_hits(spark, base_dir))


def frequent_page_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_page_paths_of(unique_requests_of(saved_access_log(spark, base_dir)))


def page_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_importance_of(page_transitions(spark, base_dir).checkpoint())
