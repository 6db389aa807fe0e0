"""Exact duplicates against a plain grouping of made-up texts."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import copies

ODD = [None, "", " ", "\t\n ", "a  b", "a b", "a\x0bb", "a b", " a b", "word " * 300_000, "A b"]


def expected(rows, older):
    groups = {}
    for place, (i, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append((not older(i), i is None, i or 0, place))
    found = []
    for text, own in groups.items():
        keep = rows[min(own)[3]][0]
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(rows[p[3]][0], keep, len(own), digest) for p in own]
    return sorted(found, key=str), len(groups)


def check(spark, rows, older):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, digest string, n int")
    found = copies.exact_duplicates(docs, older(F.col("doc_id"))).collect()
    plain, groups = expected(rows, lambda i: i is not None and older(i))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == plain
    kept = [r for r in found if r.kept]
    assert len(kept) == groups and all(r.doc_id == r.keep_id for r in kept)


def test_duplicates_equal_a_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(copies, "SHARD_DIGESTS", 40)
    rnd = random.Random(1)
    rows = [(i, t) for i, t in enumerate(ODD)] + [(100 + i, t) for i, t in enumerate(ODD)]
    rows += [(200 + i, f"text {rnd.randint(0, 150)}") for i in range(400)] + [(700 + i, "same") for i in range(200)]
    rows += [(205, rows[30][1]), (None, "same"), (None, "no id"), (None, "no id")]
    rnd.shuffle(rows)
    for older in (lambda i: i < 400, lambda i: i >= 400, lambda i: i < 0, lambda i: i >= 0):
        check(spark, rows, older)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert copies.exact_duplicates(docs, F.col("doc_id") < 1).count() == 0


def test_every_digest_has_a_slot_of_its_own():
    digests = np.random.default_rng(2).integers(0, 256, (5000, copies.DIGEST_BYTES), np.uint8)
    levels = copies.perfect_hash(digests[:4000])
    assert sorted(copies.slots(levels, digests[:4000])) == list(range(4000))
    assert copies.slots(levels, digests[4000:]).max() < 4000
    assert copies.perfect_hash(digests[:0]) == []
