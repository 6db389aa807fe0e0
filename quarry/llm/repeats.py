"""Removal of long byte strings that occur more than once, by merging sorted suffixes.

Sorting every suffix of a large corpus is needless: it is enough to sort suffixes that start at anchors.
The anchor of a window (400 bytes, say) is the lowest-hashed 8-byte string among its first starts (300), so
equal windows have their anchors at the same place, and an anchor's next bytes (101), its core, lie in all
windows that it stands for. Anchors whose core occurs once cannot stand for a repeated window and are
left out. An anchor whose whole surroundings occur twice needs no sorting either.

The other suffixes are sorted where their texts are, and exchanged as front-coded runs: each suffix
gives only what differs from the one before it. A loser tree merges the runs and compares two
suffixes only from where their known common prefix ends. Neighbours with a long enough common prefix
then tell how far each repeated string reaches to both sides of its anchor.

A passage in very many texts would bring one task a suffix from each of them. The windows over such anchors
are hashed where their texts are, and counted by Spark.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import durable
from quarry.llm.rows import free_name, number_saved_rows
from quarry.llm.tokens import slices
from quarry.sources.tables import read_table

REPEATED_BYTES = 400  # least length of a string that counts as repeated
BLOCK_BYTES = 1 << 20
PAIRWISE = 200  # classes up to this size are compared pair by pair, larger ones window by window
COMMON = 20_000  # distinct surroundings of the same core, above which no task gathers them
BUCKET_SUFFIXES = 20_000  # suffixes that one task merges at a time, give or take those of one core
HASHES = 1 << 18  # window hashes in one batch, give or take those of one anchor
ENTRY = struct.Struct("<HHHqq?")


class Lengths(NamedTuple):
    """Bytes of a window, the places in it among which its anchor is chosen, and the bytes from an anchor on that lie in all
    windows that it stands for."""

    window: int
    starts: int
    core: int

    @classmethod
    def of(cls, window: int) -> Lengths:
        if not 32 <= window < 1 << 15:
            raise ValueError("repeated strings must have 32 to 32767 bytes")
        starts = window * 3 // 4
        return cls(window, starts, window - starts + 1)


def anchors(text: bytes, size: Lengths) -> np.ndarray:
    """Ascending anchors of all windows of a text, worked out block by block."""
    found = []
    for start in range(0, len(text) - size.window + 1, BLOCK_BYTES):
        block = text[start : start + BLOCK_BYTES + size.window - 1]
        windows = len(block) - size.window + 1
        grams = np.ndarray((windows + size.starts - 1,), "<u8", block, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
        grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        keys = (grams >> np.uint64(24) << np.uint64(24)) | np.arange(len(grams), dtype=np.uint64)
        # the least key of each run of size.starts keys: least to the end of one block, then to the start of the next
        blocks = np.full(-(-len(keys) // size.starts) * size.starts, np.iinfo(np.uint64).max)
        blocks[: len(keys)] = keys
        blocks = blocks.reshape(-1, size.starts)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:windows]
        behind = np.minimum.accumulate(blocks, axis=1).ravel()[size.starts - 1 : size.starts - 1 + windows]
        least = np.minimum(ahead, behind) & np.uint64((1 << 24) - 1)
        found.append(np.unique(least).astype(np.int64) + start)
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _cores(size: Lengths):
    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash of the core of each anchor."""
        digest = xxhash.xxh3_64_intdigest
        for batch in slices(batches, 0):
            texts = (t.as_py() or b"" for t in batch.column(0))
            found = np.array([digest(t[a : a + size.core]) for t in texts for a in anchors(t, size).tolist()], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["core"])

    return cores


def _occurrences(size: Lengths):
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor with the hash of its surroundings, which reach from ``low`` to ``high``."""
        digest = xxhash.xxh3_64_intdigest
        for batch in slices(batches, 1):
            rows, places, hashes = [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                for a in anchors(text, size).tolist():
                    low, high = max(0, a - size.starts + 1), min(len(text), a + size.window)
                    rows.append(row)
                    places.append((a, low, high))
                    hashes.append((digest(text[a : a + size.core]), digest(text[low:high], a - low)))
            core, around = np.array(hashes, np.uint64).reshape(-1, 2).view(np.int64).T
            at, low, high = np.array(places, np.int64).reshape(-1, 3).T
            columns = [pa.array(rows, "int64"), *map(pa.array, (core, around, at, low, high))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "core", "around", "at", "low", "high"])

    return occurrences


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known : known + 64], b[known : known + 64]
        if x != y:
            n = min(len(x), len(y))
            differ = int.from_bytes(x[:n], "little") ^ int.from_bytes(y[:n], "little")
            return known + (((differ & -differ).bit_length() - 1) // 8 if differ else n)
        known += len(x)
    return end


def front_coded(entries: list[tuple]) -> bytes:
    """A sorted run of ``(suffix, bytes before, row, place, alone)``; each suffix without the prefix that it
    shares with the one before."""
    parts, last = [], b""
    for suffix, before, row, at, alone in entries:
        shared = common_prefix(last, suffix)
        parts += (ENTRY.pack(shared, len(suffix) - shared, len(before), row, at, alone), suffix[shared:], before)
        last = suffix
    return b"".join(parts)


def decoded(run: bytes) -> Iterator[tuple[int, tuple]]:
    """The entries of a run with the length of the prefix shared with the entry before."""
    place, last = 0, b""
    while place < len(run):
        shared, rest, before, row, at, alone = ENTRY.unpack_from(run, place)
        place += ENTRY.size
        last = last[:shared] + run[place : place + rest]
        place += rest + before
        yield shared, (last, run[place - before : place], row, at, alone)


def merged(runs: list[Iterator[tuple[int, tuple]]]) -> Iterator[tuple[int, tuple]]:
    """One sorted sequence from sorted runs, with the common prefix of each entry and the one before it.

    In the loser tree every waiting entry knows its common prefix with the entry that beat it. Of two
    entries, that with the longer prefix in common with the last output comes first; only at equal
    lengths are bytes compared, from there on."""
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[tuple | None] = [None] * leaves
    known = [0] * leaves
    for i, run in enumerate(runs):
        known[i], heads[i] = next(run, (0, None))

    def winner(i: int, j: int) -> tuple[int, int]:
        if heads[j] is None or (heads[i] is not None and known[i] > known[j]):
            return i, j
        if heads[i] is None or known[j] > known[i]:
            return j, i
        a, b = heads[i][0], heads[j][0]
        n = common_prefix(a, b, known[i])
        first = (i, j) if a[n : n + 1] <= b[n : n + 1] else (j, i)
        known[first[1]] = n
        return first

    losers, level = [0] * leaves, list(range(leaves))
    node = leaves
    while len(level) > 1:
        pairs = [winner(i, j) for i, j in zip(level[::2], level[1::2])]
        node -= len(pairs)
        losers[node : node + len(pairs)] = [loser for _, loser in pairs]
        level = [first for first, _ in pairs]
    best = level[0]
    while heads[best] is not None:
        yield known[best], heads[best]
        known[best], heads[best] = next(runs[best], (0, None))
        node = (best + leaves) // 2
        while node:
            best, losers[node] = winner(best, losers[node])
            node //= 2


def reaches(members: list[tuple], shared: list[int], size: Lengths) -> list[tuple[int, int] | None]:
    """For each suffix of a class, how many bytes before its anchor the first repeated window starts, and
    the last one. ``shared`` has the common prefix of each suffix with the one before it in the class."""
    first, last = [-1] * len(members), [size.window] * len(members)
    if len(members) <= PAIRWISE:
        lefts = [m[1][::-1] for m in members]
        for i in range(len(members)):
            right = size.window
            for j in range(i + 1, len(members)):
                right = min(right, shared[j])
                if right < size.core or right + min(len(lefts[i]), len(lefts[j])) < size.window:
                    continue
                left = common_prefix(lefts[i], lefts[j])
                if left + right >= size.window:
                    for k in (i, j):
                        first[k], last[k] = max(first[k], left), min(last[k], size.window - right)
    else:
        texts = [m[1] + m[0] for m in members]
        for back in range(size.starts):
            starts = [len(m[1]) - back for m in members]
            windows = [t[s : s + size.window] if s >= 0 and len(t) >= s + size.window else None for t, s in zip(texts, starts)]
            times = Counter(windows)
            for k, window in enumerate(windows):
                if window is not None and times[window] > 1:
                    first[k], last[k] = max(first[k], back), min(last[k], back)
    return [(a, b) if a >= b else None for a, b in zip(first, last)]


def _sorted_runs(buckets: int, size: Lengths):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            by_bucket: dict[int, list[tuple]] = {}
            for row, text, places in zip(*(batch.column(i) for i in range(3))):
                row, text = row.as_py(), text.as_py()
                for place in places.as_py():
                    if place["common"]:
                        continue
                    a = place["at"]
                    entry = (text[a : a + size.window], text[max(0, a - size.starts + 1) : a], row, a, place["alone"])
                    by_bucket.setdefault(place["core"] % buckets, []).append(entry)
            coded = [front_coded(sorted(entries)) for entries in by_bucket.values()]
            yield pa.RecordBatch.from_arrays([pa.array(by_bucket, "int64"), pa.array(coded, "binary")], ["bucket", "run"])

    return runs


def _windows(size: Lengths):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash of each window over each common anchor, with how many bytes ``back`` from the anchor it starts. That
        distance is part of the hash, so overlapping anchors don't count the same window twice."""
        digest = xxhash.xxh3_64_intdigest

        def hashed(places: list[tuple], backs: list[range], hashes: list[int]) -> pa.RecordBatch:
            row, core, at, alone = (np.repeat(c, [len(b) for b in backs]) for c in np.array(places, np.int64).reshape(-1, 4).T)
            back = np.array([b for own in backs for b in own], np.int64)
            window = np.array(hashes, np.uint64).view(np.int64)
            columns = [*map(pa.array, (row, core, at, alone.astype(bool), back, window))]
            return pa.RecordBatch.from_arrays(columns, ["row", "core", "at", "alone", "back", "window"])

        for batch in slices(batches, 1):
            places, backs, hashes = [], [], []
            for row, text, own in zip(*(batch.column(i) for i in range(3))):
                row, text = row.as_py(), text.as_py()
                for place in own.as_py():
                    if place["common"]:
                        a = place["at"]
                        places.append((row, place["core"], a, place["alone"]))
                        backs.append(range(max(0, a + size.window - len(text)), min(size.starts - 1, a) + 1))
                        hashes += [digest(text[a - b : a - b + size.window], b) for b in backs[-1]]
                        if len(hashes) >= HASHES:
                            yield hashed(places, backs, hashes)
                            places, backs, hashes = [], [], []
            yield hashed(places, backs, hashes)

    return windows


def _merge_bucket(size: Lengths):
    def merge(table: pa.Table) -> pa.Table:
        """Spans of repeated windows around the anchors whose surroundings occur once."""
        spans: list[tuple[int, int, int]] = []

        def close(members: list[tuple], shared: list[int]) -> None:
            if len(members) > 1:
                for member, reach in zip(members, reaches(members, shared, size)):
                    if reach and member[4]:
                        spans.append((member[2], member[3] - reach[0], member[3] - reach[1] + size.window))

        members: list[tuple] = []
        shared: list[int] = []
        for prefix, entry in merged([decoded(r.as_py()) for r in table["run"]]):
            if prefix < size.core:
                close(members, shared)
                members, shared = [], []
            members.append(entry)
            shared.append(prefix)
        close(members, shared)
        columns = np.array(spans, np.int64).reshape(-1, 3).T
        return pa.table({name: pa.array(c) for name, c in zip(("row", "start", "stop"), columns)})

    return merge


def repeated_spans(texts: DataFrame, min_bytes: int = REPEATED_BYTES) -> DataFrame:
    """For ``texts`` of a unique bigint ``row`` and binary ``text``: all spans ``row, start, stop`` of bytes covered
    by strings of ``min_bytes`` that start elsewhere too, in the same text or another. Spans may overlap.

    ``texts`` is read several times and must give the same rows each time, as a saved table does."""
    size = Lengths.of(min_bytes)
    # saved, so that Spark can split the many occurrences of a common core among tasks when it joins them
    cores = durable(texts.select("text").mapInArrow(_cores(size), "core bigint").groupBy("core").count().where("count > 1").select("core"))
    schema = "row bigint, core bigint, around bigint, at bigint, low bigint, high bigint"
    found = durable(texts.mapInArrow(_occurrences(size), schema).join(cores, "core", "left_semi"))
    kinds = found.groupBy("core", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("one"))
    kinds = durable(kinds)
    whole = found.where(F.col("high") - F.col("low") >= size.window).join(kinds.where("n > 1"), ["core", "around"], "left_semi")
    whole = whole.select("row", F.col("low").alias("start"), F.col("high").alias("stop"))

    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    mixed = durable(mixed.select("core", "kinds", (F.col("kinds") > COMMON).alias("common")))
    suffixes = mixed.where("not common").agg(F.sum("kinds")).first()[0] or 0
    sought = kinds.join(mixed, "core").select("one.row", F.struct("one.at", "core", (F.col("n") == 1).alias("alone"), "common").alias("place"))
    sought = sought.groupBy("row").agg(F.collect_list("place").alias("places"))
    placed = texts.join(sought, "row").select("row", "text", "places")
    runs = placed.mapInArrow(_sorted_runs(max(1, ceil(suffixes / BUCKET_SUFFIXES)), size), "bucket bigint, run binary")
    partly = runs.groupBy("bucket").applyInArrow(_merge_bucket(size), "row bigint, start bigint, stop bigint")
    if mixed.where("common").isEmpty():
        return whole.union(partly)

    schema = "row bigint, core bigint, at bigint, alone boolean, back bigint, window bigint"
    windows = placed.where(F.exists("places", lambda p: p["common"])).mapInArrow(_windows(size), schema)
    twice = windows.groupBy("core", "window").count().where("count > 1").select("core", "window")
    reach = windows.where("alone").join(twice, ["core", "window"]).groupBy("row", "at").agg(F.max("back").alias("first"), F.min("back").alias("last"))
    return whole.union(partly).union(reach.select("row", F.col("at") - F.col("first"), F.col("at") - F.col("last") + size.window))


def joined_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans, in order."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    fresh = np.flatnonzero(np.r_[True, starts[1:] > stops[:-1]])
    return list(zip(starts[fresh].tolist(), stops[np.r_[fresh[1:] - 1, len(stops) - 1]].tolist())) if len(starts) else []


def remove_repeats(docs: DataFrame, text_col: str = "text", name: str = "repeats", min_bytes: int = REPEATED_BYTES) -> DataFrame:
    """``docs`` with a struct column of ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the UTF-8 bytes left of
    each whole text once every byte of a repeated string is gone, from all of its places. Null counts as
    empty; repeated rows are repeated text. A column ``name`` that was there is replaced. ``docs`` must be a saved
    table (see ``number_saved_rows``)."""
    row, own = free_name(docs, "_row"), free_name(docs, "_spans")
    numbered = number_saved_rows(docs, row)
    spans = repeated_spans(numbered.select(F.col(row).alias("row"), F.col(text_col).cast("binary").alias("text")), min_bytes)
    spans = spans.distinct().groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("start", "stop")).alias(own))

    @F.arrow_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans):
            text, own = text.as_py() or b"", own.as_py() or []
            gone = joined_spans(*np.array([(s["start"], s["stop"]) for s in own], np.int64).reshape(-1, 2).T)
            edges = [0, *(x for span in gone for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if gone else text
            rows.append((len(text), len(text) - len(kept), len(gone), kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), ("int64", "int64", "int64", "binary"))]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "n_removed", "n_spans", "kept"])

    judged = numbered.join(spans, row, "left").withColumn(name, cut(F.col(text_col).cast("binary"), own))
    return judged.select(*(c for c in docs.columns if c.lower() != name.lower()), name)


def without_repeats(docs: DataFrame, text_col: str = "text", size_col: str = "n_chars", min_bytes: int = REPEATED_BYTES) -> DataFrame:
    """``docs`` with repeated strings of at least ``min_bytes`` cut out of their texts, and ``size_col``, if there is one, brought up to date.
    A character that a cut leaves in part goes too. Texts without repeats, null ones included, stay."""

    @F.arrow_udf("string")
    def decoded(kept: pa.Array) -> pa.Array:
        return pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], "string")

    name = free_name(docs, "_repeats")
    cut = remove_repeats(docs, text_col, name, min_bytes)
    changed = F.col(name)["n_removed"] > 0
    cut = cut.withColumn(text_col, F.when(changed, decoded(F.col(name)["kept"])).otherwise(F.col(text_col)))
    if size_col in docs.columns:
        kind = docs.schema[size_col].dataType
        cut = cut.withColumn(size_col, F.when(changed, F.length(text_col)).otherwise(F.col(size_col)).cast(kind))
    return cut.select(*docs.columns)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the removal of repeated strings does to each document of the ``documents`` table."""
    cut = remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
