"""Text quality as a probability: logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, whose L1 part leaves most of the
hashed weights at zero, and a document's score is one sparse dot product. All labelled texts take part: each
task trains on its own part of them, and the final weights are the mean over the parts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

BUCKET_BITS = 18
PART_ROWS = 8000  # labelled texts that one task trains on
HELD_ROWS = 2000  # of them, those gone through several times before the next are read
SEED = 11
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
GOOD = 0.7

# A word is a run of letters, digits and other characters, or a run of ASCII punctuation.
WORDS = re.compile(rb"[^\s!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+")
REPEATED = np.uint32(zlib.crc32(b"(the same word again)"))
BLOCK_BYTES = 1 << 20


def ngrams(text: bytes | None) -> np.ndarray:
    """Hash buckets of all words and word pairs of a UTF-8 text, with repeats. A word that repeats the
    one before it counts as one common "repeated" word, whatever it is."""
    hashes = np.fromiter((zlib.crc32(m) for m in WORDS.findall(text or b"")), np.uint32)
    if not len(hashes):
        return hashes
    hashes[1:] = np.where(hashes[1:] == hashes[:-1], REPEATED, hashes[1:])
    pairs = hashes[:-1] * np.uint32(2654435761) ^ hashes[1:]
    return (np.concatenate([hashes, pairs]) * np.uint32(2246822519)) >> np.uint32(32 - BUCKET_BITS)


def sparse(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets and their values: square roots of the counts, scaled to a unit vector."""
    index, counts = np.unique(buckets, return_counts=True)
    return index, np.sqrt(counts / max(1, counts.sum()))


class Ftrl:
    """Logistic regression by follow-the-regularised-leader, per coordinate."""

    def __init__(self) -> None:
        self.z = np.zeros(1 << BUCKET_BITS)
        self.n = np.zeros(1 << BUCKET_BITS)
        self.bias = 0.0

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[index]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(self.n[index])) / ALPHA + L2)

    def update(self, index: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(index)
        error = 1 / (1 + np.exp(-(w @ x + self.bias))) - label
        gradient = error * x
        n = self.n[index]
        self.z[index] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * w
        self.n[index] = n + gradient**2
        self.bias -= 0.02 * error


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights learned from the texts of one task, without zeros and times the number ``n`` of texts. The bias has index -1."""
    model, order, total, held = Ftrl(), np.random.default_rng(SEED), 0, []

    def learn() -> None:
        for _ in range(EPOCHS):
            for k in order.permutation(len(held)):
                model.update(*held[k])
        held.clear()

    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            index, x = sparse(ngrams(text.as_py()))
            held.append((index, x.astype(np.float32), label))
            total += 1
            if len(held) == HELD_ROWS:
                learn()
    learn()
    if total:
        weights = model.weights()
        index = np.flatnonzero(weights)
        columns = [np.r_[-1, index], total * np.r_[model.bias, weights[index]], np.r_[total, np.zeros(len(index), np.int64)]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["index", "weight", "n"])


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> tuple[np.ndarray, float]:
    """Weights and bias learned from all rows with a label of 0 or 1. Without any such row every score is a half. Each
    partition is trained on by itself; ``labelled_documents`` makes them large enough. The driver gets the finished weights only."""
    rows = labelled.select(F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("int").alias("label"))
    trained = rows.where("label in (0, 1)").mapInArrow(_trained, "index bigint, weight double, n bigint")
    table = trained.groupBy("index").agg(F.sum("weight").alias("weight"), F.sum("n").alias("n")).toArrow()
    index, total, n = (table[name].to_numpy() for name in ("index", "weight", "n"))
    weights = np.zeros((1 << BUCKET_BITS) + 1)  # the bias comes last
    weights[index] = total / max(1, n.sum())
    return weights[:-1], float(weights[-1])


def score(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of each whole text in column ``name``. Null and
    empty texts get the score of a text without n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 MB, whatever the data

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        weights, bias = shared.value
        found = (sparse(ngrams(t.as_py())) for t in texts)
        return pa.array([float(1 / (1 + np.exp(-(weights[i] @ x + bias)))) for i, x in found], "double")

    return docs.withColumn(name, probability(F.col(text_col).cast("binary")))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and quality label of all labelled documents, in partitions of about ``PART_ROWS``. An id that is labelled or
    occurs more than once counts once."""
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    parts = max(1, ceil(labels.count() / PART_ROWS))
    found = docs.select("doc_id", "text").repartition(parts, "doc_id").join(labels, "doc_id")
    single = found.groupBy("doc_id", "quality").agg(F.max("text").alias("text")).sortWithinPartitions("doc_id")
    return single.coalesce(parts)  # a join may leave more and smaller partitions than it was given


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones. The quarter of the ids whose
    CRC-32 leaves 2 when divided by four is held out of learning, to measure accuracy on."""
    held_out = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    scored = score(docs, fit(labelled_documents(docs.where(~held_out), labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, text_col: str = "text", good: float = GOOD) -> DataFrame:
    """``docs`` without those that score under ``good``, by a model of the labelled ones among them."""
    model = fit(labelled_documents(docs, labels))
    return score(docs, model, text_col, "_quality").where(F.col("_quality") >= good).select(*docs.columns)
