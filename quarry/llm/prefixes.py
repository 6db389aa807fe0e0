"""The trie of conversation beginnings: what conversations share, and what storing it once saves.

Every distinct beginning is a node. Figures over all nodes below a node are worked out by time-forward processing:
nodes are sorted by level, deepest first, and each sends its totals to its parent through a priority queue, which
gives them out when the parent's turn comes and keeps on disk what doesn't fit into memory.

A node whose conversations number at most the square root of all turns is light. The subtrees that begin with a light
node under a heavy one are the shards: they are worked out side by side, and each is small next to the table. Spark
then adds up the totals of the shards' roots for each heavy parent. The heavy nodes, at most the square root of all
turns again, pass them on among themselves in one more round.
"""

from __future__ import annotations

import hashlib
import heapq
import tempfile
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import durable

PATH_BYTES = 16
QUEUE_ROOM = 500_000  # messages that a queue keeps in memory
READ_ROWS = 4096
ROOT = hashlib.blake2b(digest_size=PATH_BYTES).digest()


class MessageQueue:
    """Rows of four integers, given back in ascending order. Beyond ``room`` rows they go to disk as sorted runs."""

    def __init__(self, room: int = QUEUE_ROOM) -> None:
        self.room, self.runs = room, []
        self.heap: list[tuple[tuple[int, ...], int]] = []  # a row and the run it is from, or -1

    def push(self, row: tuple[int, ...]) -> None:
        heapq.heappush(self.heap, (row, -1))
        if len(self.heap) > self.room + len(self.runs):
            file = tempfile.TemporaryFile()  # the task's own, and gone with it
            np.array(sorted(row for row, run in self.heap if run < 0), np.int64).tofile(file)
            file.seek(0)
            self.runs.append(self._rows(file))
            self.heap = [entry for entry in self.heap if entry[1] >= 0]
            heapq.heapify(self.heap)
            self._refill(len(self.runs) - 1)

    @staticmethod
    def _rows(file) -> Iterator[tuple[int, ...]]:
        with file:
            while data := file.read(READ_ROWS * 32):
                yield from map(tuple, np.frombuffer(data, np.int64).reshape(-1, 4).tolist())

    def _refill(self, run: int) -> None:
        if run >= 0 and (row := next(self.runs[run], None)):
            heapq.heappush(self.heap, (row, run))

    def take(self, receiver: tuple[int, int]) -> Iterator[tuple[int, ...]]:
        """Removes and gives the rows that begin with ``receiver``, the least that is left."""
        while self.heap and self.heap[0][0][:2] == receiver:
            row, run = heapq.heappop(self.heap)
            self._refill(run)
            yield row


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each node what the nodes below it pass on. Nodes come deepest first, then by conversation; one marked
    ``top`` has its parent elsewhere."""
    queue = MessageQueue()
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in ("depth", "conv_id", "parent_conv_id", "top")}
        sums = [batch.column(name).to_pylist() for name in ("n_children", "n_leaves", "saved_tokens")]
        for i, (depth, conv, parent, top) in enumerate(zip(*columns.values())):
            children, leaves, saved = (c[i] for c in sums)
            for _, _, below, less in queue.take((-depth, conv)):
                children, leaves, saved = children + 1, leaves + below, saved + less
            leaves = leaves if children else 1
            for column, value in zip(sums, (children, leaves, saved)):
                column[i] = value
            if not top:
                queue.push((1 - depth, parent, leaves, saved))
        own = [batch.column(i) for i in range(batch.num_columns - 3)]
        yield pa.RecordBatch.from_arrays([*own, *(pa.array(c, "int64") for c in sums)], batch.schema.names)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each turn together with all before it, and of those before it."""
    conv, running, depth = None, None, 0
    for batch in batches:
        depths, paths, before = [], [], []
        for own, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if own != conv:
                conv, running, depth = own, hashlib.blake2b(digest_size=PATH_BYTES), 0
            before.append(running.digest())
            role, text = role.encode(), text.encode()
            running.update(b"%d %d " % (len(role), len(text)) + role + text)
            depth += 1
            depths.append(depth)
            paths.append(running.digest())
        arrays = [batch.column(0), pa.array(depths, "int64"), pa.array(paths, "binary"), pa.array(before, "binary"), batch.column(3)]
        yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "depth", "path", "before", "chars"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each path; rows come in order of both."""
    path, running = None, None
    row = lambda done: pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], "binary"), pa.array([d for _, d in done], "string")], ["path", "ends_sha256"])
    for batch in batches:
        done = []
        for own, conv in zip(*(batch.column(i).to_pylist() for i in range(2))):
            if own != path:
                if running:
                    done.append((path, running.hexdigest()))
                path, running = own, hashlib.sha256(b"%d" % conv)
            else:
                running.update(b",%d" % conv)
        yield row(done)
    if running:
        yield row([(path, running.hexdigest())])


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conv_id`` is the smallest id of the conversations that begin like this, which with ``depth`` (the number of turns)
    names the node; ``parent_conv_id`` is that of the node one turn shorter, null for the root. ``n_convs`` conversations
    begin like this. ``n_children`` nodes are one turn longer, ``n_leaves`` nodes of the subtree have none below them, and
    storing every turn of the subtree once saves ``saved_tokens`` characters. ``ends_sha256`` is the digest of the ids of
    the conversations that end here, ascending and joined by commas.

    ``turns`` has the whole-number ``conv_id``, ``turn``, ``role`` and ``text``; nulls in role and text count as empty, and
    equal turn numbers are ordered by role and text. The ids of ``conversations`` take part even without turns. Rows
    without ``conv_id`` are left out, and other columns are ignored. Without conversations there is no node."""
    known = turns.where("conv_id is not null")
    filled = known.select(F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    schema = "conv_id bigint, depth bigint, path binary, before binary, chars bigint"
    steps = ordered.select("conv_id", "role", "text", F.length("text").cast("bigint").alias("chars")).mapInArrow(_paths, schema)
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct()
    starts = ids.select("conv_id", F.lit(0).cast("bigint"), F.lit(ROOT), F.lit(None).cast("binary"), F.lit(0).cast("bigint"))
    steps = durable(steps.union(starts))

    same = [F.max(c).alias(c) for c in ("depth", "before", "chars")]  # equal in all rows of a path
    nodes = steps.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same)
    nodes = durable(nodes)
    parents = nodes.select(F.col("path").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, "before", "left")
    zero = F.lit(0).cast("bigint")
    saved = (F.col("n_convs") - 1) * F.col("chars")
    heavy = (F.col("n_convs") > isqrt(steps.count())) | (F.col("depth") == 0)

    tops = nodes.where(heavy).select("path")
    under = steps.join(tops.withColumnRenamed("path", "before"), "before", "left_semi").join(tops, "path", "left_anti")
    light = nodes.where(~heavy).join(under.select("conv_id", F.col("path").alias("shard")), "conv_id")
    columns = ["path", "before", "depth", "conv_id", "parent_conv_id", "n_convs"]
    light = light.select(*columns, "shard", (F.col("path") == F.col("shard")).alias("top"), zero.alias("n_children"), zero.alias("n_leaves"), saved.alias("saved_tokens"))
    order = [F.col("depth").desc(), F.col("conv_id")]
    light = light.repartition("shard").sortWithinPartitions(*order).drop("shard")
    light = durable(light.mapInArrow(_totals, _columns(light)))

    sums = [F.count("*").alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s")]
    passed = light.where("top").groupBy(F.col("before").alias("path")).agg(*sums)
    upper = nodes.where(heavy).join(passed, "path", "left").select(
        *columns, (F.col("depth") == 0).alias("top"), F.coalesce("c", zero).alias("n_children"), F.coalesce("l", zero).alias("n_leaves"),
        (saved + F.coalesce("s", zero)).alias("saved_tokens"),
    )
    upper = upper.repartition(1).sortWithinPartitions(*order)  # at most the square root of all turns
    whole = light.union(upper.mapInArrow(_totals, _columns(upper)))

    ends = steps.groupBy("conv_id").agg(F.max_by("path", "depth").alias("path")).select("path", "conv_id")
    ends = ends.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(_id_digests, "path binary, ends_sha256 string")
    none = F.lit(hashlib.sha256().hexdigest())
    return whole.join(ends, "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
