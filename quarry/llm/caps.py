"""Near-duplicate embeddings through spherical-cap filters.

A filter is a direction, and a vector belongs to the filters it points towards. The directions form a
product code: one random unit vector for each half of the dimensions, so a vector's best filters among
``k * k`` are listed from two short score lists. A vector takes every filter that scores within
``MARGIN`` of its best one; of pairs with a cosine of just 0.95 about three in a thousand then share no
filter of one code. So there are ``CODES`` independent codes, and a pair is missed only if it shares no filter
of any. Vectors that meet in a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import connected_components, durable
from quarry.sources.tables import read_table

MIN_COSINE = 0.95
MARGIN = 0.05
CODES = 2
VECTORS_A_FILTER = 512  # sets the number of directions, and with it the mean size of a filter
CHUNK = 4096  # vectors of one filter that are compared with as many others in one step
SEED = 5


@lru_cache(8)
def directions(dimensions: int, each: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each code, ``each`` random directions for either half of the dimensions, scaled so that a pair has unit length."""
    random, codes = np.random.default_rng(SEED), []
    for _ in range(CODES):
        halves = []
        for size in (dimensions - dimensions // 2, dimensions // 2):
            code = random.normal(size=(each, size))
            halves.append(code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12) / np.sqrt(2))
        codes.append((halves[0], halves[1]))
    return codes


def filters_of(unit: np.ndarray, each: int, margin: float = MARGIN) -> list[np.ndarray]:
    """Ascending numbers of the filters of each row of unit vectors, those of one code after those of another."""
    found = []
    for number, (first, second) in enumerate(directions(unit.shape[1], each)):
        split, own = first.shape[1], []
        for a, b in zip(unit[:, :split] @ first.T, unit[:, split:] @ second.T):
            least = a.max() + b.max() - margin
            i, j = np.flatnonzero(a >= least - b.max()), np.flatnonzero(b >= least - a.max())
            x, y = np.nonzero(a[i][:, None] + b[j] >= least)
            own.append((number * each + i[x]) * each + j[y])
        found.append(own)
    return [np.concatenate(own) for own in zip(*found)]


def unit_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each dimension in a column of vectors, and these vectors in double precision at unit length."""
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        x = values[starts[rows][:, None] + np.arange(size)].astype(np.float64)
        x /= np.abs(x).max(1, keepdims=True)
        yield rows, x / np.linalg.norm(x, axis=1, keepdims=True)


def _filter_rows(each: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None] * batch.num_rows
            for rows, unit in unit_vectors(batch.column(1)):
                for row, filters in zip(rows, filters_of(unit, each)):
                    found[row] = filters
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], [*batch.schema.names, "filters"])

    return rows


def forest(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what the matrix connects, at most one for each column and each row."""
    links, rows, columns = [], near.any(1), near.any(0)
    while rows.any():
        group = np.zeros(len(rows), bool)
        group[rows.argmax()] = True
        root = left[rows.argmax()]
        while group.any():
            rows &= ~group
            reached = near[group].any(0) & columns
            columns &= ~reached
            group = near[:, reached].any(1) & rows
            for ids in (right[reached], left[group]):
                links.append((np.full(len(ids), root), ids))
    return links


def _comparer(min_cosine: float):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """Links between two chunks of a filter, or within one. A pair counts in the first filter it
        shares only, so counts of several filters add up."""
        left, right = (k.as_py() for k in key[1:])
        side = table["chunk"].to_numpy()
        node, weight = table["node"].to_numpy(), table["n"].to_numpy()
        lists = table["earlier"].to_pylist()
        counts, links = np.zeros(len(node), np.int64), []
        for rows, x in unit_vectors(table["vector"].combine_chunks()):  # vectors of another dimension are never alike
            earlier = sorted({f for i in rows for f in lists[i]})
            column = {f: k for k, f in enumerate(earlier)}
            member = np.zeros((len(rows), len(earlier)), np.float32)
            for k, i in enumerate(rows):
                member[k, [column[f] for f in lists[i]]] = 1
            a, b = np.flatnonzero(side[rows] == left), np.flatnonzero(side[rows] == right)
            near = x[a] @ x[b].T >= min_cosine
            if left == right:
                np.fill_diagonal(near, False)
            fresh = near & (member[a] @ member[b].T == 0)
            counts[rows[a]] += fresh @ weight[rows[b]]
            if left != right:
                counts[rows[b]] += weight[rows[a]] @ fresh
            links += forest(near, rows[a], rows[b])
        some = np.flatnonzero(counts)
        ends = [np.concatenate([p[k] for p in links]) if links else np.zeros(0, np.int64) for k in (0, 1)]
        return pa.table({
            "a": pa.array(np.r_[node[some], node[ends[0].astype(int)]], "int64"),
            "b": pa.array(np.r_[node[some], node[ends[1].astype(int)]], "int64"),
            "n": pa.array(np.r_[counts[some], np.zeros(len(ends[0]), np.int64)], "int64"),
        })

    return compare


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with at least ``min_cosine``), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (it is that smallest one).

    Vectors that are null, zero, or hold a null, NaN or infinite component link with nothing. Equal
    vectors are one node with a weight. ``min_cosine`` must not be below 0.95, for which the filters are made.
    The vectors of a large filter are dealt into chunks, and each pair of chunks is compared by itself."""
    if min_cosine < MIN_COSINE:
        raise ValueError(f"min_cosine must be at least {MIN_COSINE}")
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    vector = F.col(vector_col) if single else F.col(vector_col).cast("array<double>")
    kind = "float" if single else "double"
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, vector).alias("vector"))
    digest = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))  # 128 bits stand for a vector when classes meet their rows
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    classes = durable(classes.withColumn("node", F.monotonically_increasing_id()))
    each = max(4, int(np.ceil(np.sqrt(classes.count() / VECTORS_A_FILTER))))

    filtered = classes.select("node", "vector", "n").mapInArrow(_filter_rows(each), f"node bigint, vector array<{kind}>, n bigint, filters array<int>")
    sizes = filtered.select(F.explode("filters").alias("filter")).groupBy("filter").count().where("count > 1")
    chunks = sizes.select("filter", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    met = filtered.select("*", F.explode("filters").alias("filter")).join(chunks, "filter")
    met = met.withColumn("chunk", F.pmod(F.hash("node"), "chunks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    met = met.select("filter", F.least("chunk", "other").alias("left"), F.greatest("chunk", "other").alias("right"), "chunk", "node", "n", "vector", F.filter("filters", lambda f: f < F.col("filter")).alias("earlier"))
    found = durable(met.groupBy("filter", "left", "right").applyInArrow(_comparer(min_cosine), "a bigint, b bigint, n bigint"))

    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    roots = connected_components(found.where("n = 0").select("a", "b"))
    classes = classes.join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = classes.groupBy("root").agg(F.min("first").alias("component"))
    classes = classes.join(firsts, "root").select(digest.alias("digest"), "component", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"))
    rows = rows.select("id", F.when(F.col("vector").isNotNull(), digest).alias("digest"))
    joined = rows.join(classes, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return joined.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"))
