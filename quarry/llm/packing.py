"""Packing documents into training sequences of one length, as a cutting-stock problem.

Documents are cut at every full sequence length; the remainders are the items to pack. A linear
program over the histogram of item lengths finds how often to use which pattern of lengths. Its
patterns come from column generation: a knapsack over the current prices of the lengths proposes the
next one. The rounded patterns are then given to the items by their rank among items of one length,
so Spark's driver sees a histogram, never the documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.graph import durable
from quarry.llm.tokens import read_file, slices, vocabulary
from quarry.operators.relational import number_rows
from quarry.sources.tables import read_table

SEQUENCE_TOKENS = 4096
UNIT = 16  # item lengths are rounded up to this many tokens in the linear program
END_ID = 2
WORD_VOCABULARY = "word_bpe_49k.json"
GAP = 1e-3  # column generation ends this close to the optimum of the linear program


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` within ``capacity``, by dynamic programming."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if fits[room]:
            worth = prices[: fits[room]] + value[room - sizes[: fits[room]]]
            k = int(worth.argmax())
            if worth[k] > value[room] + 1e-12:
                value[room], last[room] = worth[k], k
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= int(sizes[last[room]])
    return float(value[capacity]), counts


def cutting_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Patterns with the number of sequences to fill by each, so that every item has exactly one place.

    ``sizes`` are ascending and at most ``capacity``; ``demand`` (all positive) counts the items of each. The
    linear program is solved by the revised simplex method; what its rounded-down solution leaves over,
    less than one sequence for each pattern, is packed largest first."""
    if not len(sizes):
        return []
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    amounts = inverse @ demand
    while True:
        prices = inverse.sum(0)
        value, pattern = best_pattern(prices, sizes, capacity)
        if value <= 1 + GAP:
            break
        direction = inverse @ pattern
        ratios = np.where(direction > 1e-9, amounts / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratios.argmin())
        patterns[:, out] = pattern
        pivot = inverse[out] / direction[out]
        inverse = inverse - np.outer(direction, pivot)
        inverse[out] = pivot
        amounts = np.maximum(amounts - ratios[out] * direction, 0)
        amounts[out] = ratios[out]
    plan, left = [], demand.astype(np.int64).copy()
    for times, pattern in zip(np.floor(amounts + 1e-6).astype(np.int64), patterns.T.astype(np.int64)):
        used = pattern > 0
        times = min(int(times), int((left[used] // pattern[used]).min()))
        if times:
            plan.append((times, pattern))
            left -= times * pattern
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], room // sizes[k])
            room -= int(pattern[k] * sizes[k])
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


def places(plan: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """The plan as runs over all items in ascending order of size: first item (from 0), first sequence and
    items of this size in each sequence."""
    ranks = np.cumsum([0, *sum(times * pattern for times, pattern in plan)])[:-1] if plan else []
    runs, sequence = [], 0
    for times, pattern in plan:
        for k in np.flatnonzero(pattern):
            runs.append((ranks[k], sequence, pattern[k]))
            ranks[k] += times * pattern[k]
        sequence += times
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 3).T)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, unit: int = UNIT) -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset`` (the piece's place in its sequence, gapless).

    The column ``length`` holds 1 to ``capacity`` tokens; every row gets one place, repeated rows too.
    The driver holds one count for each of the ``capacity / unit`` length classes."""
    columns = pieces.columns
    # saved first: finding the ranges of the sort reads the pieces once more
    sized = durable(pieces).select("*", F.ceil(F.col("length") / unit).alias("_size"), F.monotonically_increasing_id().alias("_any"))
    # the second key lets a common size, such as that of full sequences, be sorted by many tasks
    items = number_rows(sized, [F.col("_size"), F.col("_any")], "_place")
    histogram = sorted(items.groupBy("_size").count().collect())
    sizes, demand = (np.array([r[i] for r in histogram], np.int64) for i in (0, 1))
    first, sequence, each = places(cutting_plan(sizes, demand, capacity // unit))

    @F.arrow_udf("bigint")
    def sequence_of(place: pa.Array) -> pa.Array:
        rank = place.to_numpy(zero_copy_only=False) - 1
        run = np.searchsorted(first, rank, "right") - 1
        return pa.array(sequence[run] + (rank - first[run]) // each[run])

    before = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    placed = items.withColumn("sequence_id", sequence_of("_place"))
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("bigint"))
    return placed.select(*columns, "sequence_id", "offset")


def cut_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Pieces of at most ``SEQUENCE_TOKENS`` ids of every whole text plus its end id: the document's id,
    ``start`` and ``length`` within the document's ids, ``ids_crc32`` and ``doc_tokens``, and the ``ids``
    themselves if asked for. A null or empty text is a piece with the end id alone."""
    content = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))  # a few MB
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary(content.value)
        for batch in slices(batches, 1):
            ids, edges = table.ids(batch.column(1))
            rows, columns, parts = [], [[], [], [], []], []
            for row, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(own), SEQUENCE_TOKENS):
                    part = own[start : start + SEQUENCE_TOKENS]
                    rows.append(row)
                    for column, value in zip(columns, (start, len(part), zlib.crc32(part), len(own))):
                        column.append(value)
                    if with_ids:
                        parts.append(part.astype(np.int32))
            arrays = [batch.column(0).take(pa.array(rows, "int64")), *(pa.array(c, "int64") for c in columns)]
            names = [id_col, "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                arrays, names = [*arrays, pa.array(parts, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    texts = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    return texts.mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack(cut_documents(docs, tokenizer_file))


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packing of the whole ``documents`` table with the word vocabulary in ``$TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
