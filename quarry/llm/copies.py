"""Exact duplicates of documents seen before, found through a minimal perfect hash.

Texts are equal when they agree after every run of white space is one space. The digests of the older
documents are dealt into shards, and each shard gets a minimal perfect hash: levels of bits in which every
digest has one bit to itself. The number of set bits before it is the digest's slot, so a shard holds its
digests and what they stand for without any gap or pointer. A new digest always leads to some slot or to
none; only comparing all its bytes with the digest there tells whether the text is known.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import durable
from quarry.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
DIGEST_BYTES = 32
SHARD_DIGESTS = 1 << 14  # rows for each shard; bounds what one task holds at a time
SPREAD = 2  # bits of a level for each digest that is still without a slot


def text_digest(text: str) -> Column:
    """SHA-256 of a text with single spaces; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " "), 256))


def _bytes(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint8).reshape(-1, DIGEST_BYTES)


def _bits(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Each digest's bit in a level of ``size`` bits."""
    words = digests.view("<u8")
    mixed = (words[:, 0] + np.uint64(level) * (words[:, 1] | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> list[np.ndarray]:
    """Levels for distinct digests. A digest that shares its bit with others goes on to the next level."""
    levels = []
    while len(digests):
        size = SPREAD * len(digests) + 7 & ~7
        own = _bits(digests, len(levels), size)
        alone = np.bincount(own, minlength=size) == 1
        levels.append(alone)
        digests = digests[~alone[own]]
    return levels


def slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest: from 0 without gaps for those hashed, any or -1 for others."""
    found, left, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, alone in enumerate(levels):
        own = _bits(digests[left], level, len(alone))
        rank, hit = np.cumsum(alone), alone[own]
        found[left[hit]] = before + rank[own[hit]] - 1
        before, left = before + int(rank[-1]), left[~hit]
    return found


def digest_index(known: DataFrame) -> DataFrame:
    """One row per shard of distinct ``digest``: the bits of each level, and the digests, ``keep_id``, ``keep_row`` and ``n``
    in the order of their slots."""
    id_type = known.schema["keep_id"].dataType.simpleString()

    def build(table: pa.Table) -> pa.Table:
        digests = _bytes(table["digest"])
        levels = perfect_hash(digests)
        order = np.argsort(slots(levels, digests))
        bits = pa.array([[np.packbits(level).tobytes() for level in levels]], pa.list_(pa.binary()))
        ordered = [table[name].combine_chunks().take(pa.array(order)) for name in ("keep_id", "keep_row", "n")]
        ordered = [pa.ListArray.from_arrays([0, len(order)], column) for column in ordered]
        columns = [table["shard"][:1].combine_chunks(), bits, pa.array([digests[order].tobytes()]), *ordered]
        return pa.table(dict(zip(("shard", "levels", "digests", "keep_ids", "keep_rows", "sizes"), columns)))

    schema = f"shard bigint, levels array<binary>, digests binary, keep_ids array<{id_type}>, keep_rows array<bigint>, sizes array<bigint>"
    return known.groupBy("shard").applyInArrow(build, schema)


def look_up(index: DataFrame, new: DataFrame) -> DataFrame:
    """All distinct digests, known or new, with ``keep_id``, ``keep_row`` and ``n``. The rows of a new digest that is known
    add to those of its slot; the others are groups of their own."""
    id_type = new.schema["keep_id"].dataType.simpleString()

    def resolve(index: pa.Table, new: pa.Table) -> pa.Table:
        new = new.select(["digest", "keep_id", "keep_row", "n"])
        if not index.num_rows:
            return new
        levels, stored, ids, rows, sizes = (index[c][0] for c in ("levels", "digests", "keep_ids", "keep_rows", "sizes"))
        levels = [np.unpackbits(np.frombuffer(level.as_py(), np.uint8)).astype(bool) for level in levels]
        stored = np.frombuffer(stored.as_py(), np.uint8).reshape(-1, DIGEST_BYTES)
        digests, sizes = _bytes(new["digest"]), sizes.values.to_numpy().copy()
        slot = slots(levels, digests)
        known = (slot >= 0) & (stored[slot] == digests).all(axis=1)
        sizes[slot[known]] += new["n"].to_numpy()[known]
        old = pa.table([pa.array([d.tobytes() for d in stored]), ids.values, rows.values, pa.array(sizes)], new.schema.names)
        return pa.concat_tables([old.cast(new.schema), new.filter(pa.array(~known))])

    schema = f"digest binary, keep_id {id_type}, keep_row bigint, n bigint"
    return index.groupBy("shard").cogroup(new.groupBy("shard")).applyInArrow(resolve, schema)


def exact_duplicates(docs: DataFrame, older: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the id of the row that stays of all equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text with single spaces).

    Of equal texts one that is ``older`` stays if there is one, and of these the row with the smallest id. Rows
    without an id come last, and of rows that repeat an id one stays. Null and empty texts are equal, and so are
    texts of white space only. The columns of ``docs`` may have any names.

    Equal texts are counted where they are before they move, so a text that a third of all documents share is
    one row for each task; the result joins back on the digests, never on texts."""
    rows = durable(docs.select(
        F.col(id_col).alias("id"), F.coalesce(older, F.lit(False)).alias("older"), text_digest(text_col).alias("digest"),
        F.monotonically_increasing_id().alias("row"),  # fixed by the checkpoint
    ))
    shards = max(1, ceil(rows.count() / SHARD_DIGESTS))

    def distinct(part: DataFrame) -> DataFrame:
        first = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")
        groups = part.groupBy("digest").agg(first, F.count("*").alias("n"))
        shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
        return groups.select(shard, "digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "n")

    groups = look_up(digest_index(distinct(rows.where("older"))), distinct(rows.where("not older")))
    return rows.join(groups, "digest").select(
        F.col("id").alias(id_col), "keep_id", F.col("n").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal texts in the whole ``documents`` table. The lower half of its range of ids counts as seen before."""
    docs = read_table(spark, base_dir, "documents")
    middle = docs.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0]
    return exact_duplicates(docs, F.col("doc_id") <= F.lit(middle))
