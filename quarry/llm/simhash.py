"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

Two 64-bit fingerprints that differ in at most four bits differ in at most two bits of one 32-bit
half. Of the three blocks of that half, one is then equal in both, and the other two blocks together
(21 or 22 bits) differ in at most two bits. The perfect binary Golay code maps every 23-bit word to
the one codeword within three bits, so the words within one bit of a fingerprint's segment decode to
a few codeword indices, and segments at most two bits apart share one of them: the index of the word
half-way between. Equal block plus codeword index is the key on which fingerprints meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import connected_components, durable
from quarry.llm.rows import free_name, number_saved_rows
from quarry.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4  # the key scheme is built for this distance and finds every smaller one too
HASH_SEED = 42
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SHINGLES_AT_ONCE = 1 << 16
SMALL_BUCKET = 16

# (shift, width) of the three blocks of each half of a fingerprint
BLOCKS = [((0, 10), (10, 11), (21, 11)), ((32, 10), (42, 11), (53, 11))]


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text: bit i is set when more than half of the
    shingles' XXH64 values have it. A-Z is lower-cased, words are split at ASCII white space, a text
    shorter than a shingle counts as one shingle, and a text without words (or null) gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(shingle_words, len(words)) - 1
    n = len(words) - span
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, SHINGLES_AT_ONCE):
        j = min(n, i + SHINGLES_AT_ONCE)
        bounds = zip(starts[i:j].tolist(), ends[i + span : j + span].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in bounds], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist())


def fingerprints_of(shingle_words: int = SHINGLE_WORDS):
    """Column function from a binary text column to its fingerprint as a bigint (same 64 bits)."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return simhash


@cache
def golay_decoder() -> np.ndarray:
    """For each 23-bit word, the 12-bit index of the codeword within three bits of it."""
    index = np.arange(1 << 12, dtype=np.int64)
    codeword = np.zeros_like(index)
    for bit in range(12):
        codeword ^= np.where(index >> bit & 1, GOLAY_GENERATOR << bit, 0)
    bits = 1 << np.arange(23)
    errors = {0}
    for _ in range(3):
        errors |= {e ^ int(b) for e in errors for b in bits}
    table = np.zeros(1 << 23, np.uint16)
    for e in errors:
        table[codeword ^ e] = index
    return table


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints (uint64): any two at most four bits apart have a key in common.
    Returns the position of each key's fingerprint, and the keys."""
    decoder = golay_decoder()
    owners, keys = [], []
    for half, blocks in enumerate(BLOCKS):
        for equal in range(3):
            block = [(values >> np.uint64(s)).astype(np.int64) & ((1 << w) - 1) for s, w in blocks]
            (x, y), width = [i for i in range(3) if i != equal], blocks
            word = block[x] | block[y] << width[x][1]
            flips = np.r_[0, 1 << np.arange(width[x][1] + width[y][1])]
            found = np.sort(decoder[word[:, None] ^ flips], axis=1)
            fresh = np.c_[np.ones(len(found), bool), found[:, 1:] != found[:, :-1]]
            row, col = np.nonzero(fresh)
            owners.append(row)
            keys.append((half * 3 + equal) << 23 | block[equal][row] << 12 | found[row, col].astype(np.int64))
    return np.concatenate(owners), np.concatenate(keys)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 4096):
            values = batch.column(0).slice(i, 4096).to_numpy(zero_copy_only=False)
            owner, key = golay_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[owner])], ["key", "fp"])


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def link_bucket(values: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within one bucket: a forest, not all pairs. A value
    is compared only with those not reached yet, so a dense bucket takes few passes."""
    left, links = values, []
    while len(left):
        waiting, left = [left[:1]], left[1:]
        while waiting and len(left):
            group = waiting.pop()
            for v in group:
                near = _near(left, v, max_bits)
                if near.any():
                    links.append((np.full(near.sum(), v), left[near]))
                    waiting.append(left[near])
                    left = left[~near]
                    if not len(left):
                        break
    return links


def _linker(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; a key's rows may continue in the next batch."""

        def links_of(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            found = []
            for s, n in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
                found += link_bucket(values[s : s + n], max_bits)
            small = np.repeat((sizes > 1) & (sizes <= SMALL_BUCKET), sizes)
            keys, values = keys[small], values[small]
            for step in range(1, SMALL_BUCKET):
                near = (keys[step:] == keys[:-step]) & _near(values[step:], values[:-step], max_bits)
                found.append((values[:-step][near], values[step:][near]))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        key_parts, value_parts = [], []
        for batch in batches:
            keys, values = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:2])
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if cut or (key_parts and key_parts[-1][-1] != keys[0]):
                done = np.concatenate([*key_parts, keys[:cut]]), np.concatenate([*value_parts, values[:cut]])
                yield from links_of(done[0], done[1].view(np.uint64))
                key_parts, value_parts = [], []
            key_parts.append(keys[cut:])
            value_parts.append(values[cut:])
        if key_parts:
            yield from links_of(np.concatenate(key_parts), np.concatenate(value_parts).view(np.uint64))

    return link


def fingerprint_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (the one bigint column of ``values``) that differ in
    at most ``max_bits`` (0 to 4) bits. Within a bucket of equal keys the links form a forest or, in
    small buckets, all its pairs: every connection is kept, but not every pair is listed."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    keys = values.mapInArrow(_key_rows, "key bigint, fp bigint")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(_linker(max_bits), "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id among the documents reachable over fingerprints at most ``max_bits`` bits apart.

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows stay, each
    with the same result; null ids are never chosen as ``component_id`` unless a group has no other.
    Equal fingerprints are one node of the graph, so a large group of copies costs one row."""
    prints = docs.select(F.col(id_col).alias("_id"), fingerprints_of(shingle_words)(F.col(text_col).cast("binary")).alias("_fp"))
    prints = durable(prints)
    classes = durable(prints.groupBy("_fp").agg(F.min("_id").alias("_first")))
    roots = connected_components(fingerprint_links(classes.select("_fp"), max_bits))
    classes = classes.join(roots, classes["_fp"] == roots["node"], "left").select(
        "_fp", "_first", F.coalesce("root", "_fp").alias("_root")
    )
    firsts = classes.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = classes.select("_fp", "_root").join(firsts, "_root").select("_fp", "component_id")
    return prints.join(named, "_fp").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document left of every group of near-duplicates: the first by id, and of rows
    that repeat an id, one. ``docs`` must be a saved table (see ``number_saved_rows``)."""
    row = free_name(docs, "_row")
    numbered = number_saved_rows(docs, row)
    groups = near_duplicates(numbered.select(F.struct(id_col, row).alias("doc"), F.col(text_col).alias("text")), "doc", "text", **options)
    kept = groups.where("doc = component_id").select(F.col("doc")[row].alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
