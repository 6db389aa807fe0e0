"""Language identification in two steps: the language family first, then the language within it.

Both steps hold one-versus-one linear support vector machines over hashed byte n-grams of the
lower-cased text. Close relatives are thus told apart by machines that saw nothing but them.

All labelled texts take part in learning. They are dealt into blocks, each task trains the machines of one
block, and a machine's final weights are the mean over the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

UNDETERMINED = "und"
BLOCK_ROWS = 2000  # labelled texts whose machines are trained together
SEED = 7
BUCKETS = 2048  # hashed features of each n-gram length
GRAM_BYTES = (2, 4)
FEATURES = BUCKETS * len(GRAM_BYTES)
BLOCK_BYTES = 1 << 20
EPOCHS = 20
COST = 10.0
SHORT_TEXT = 100  # characters below which a text says too little to be called foreign
FOREIGN_SHARE = 0.001  # share of the labelled texts that may be less like their language than a text that is kept
LIKENESS_STEPS = 10_000  # likeness is counted in steps of this fraction

# Families of common languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt ug uz",
    "indic": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def features(text: str | None) -> np.ndarray:
    """Unit vector of the square roots of hashed n-gram counts of the whole text, taken block by block."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    counts = np.zeros((len(GRAM_BYTES), BUCKETS), np.int64)
    for start in range(0, len(data), BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES + max(GRAM_BYTES) - 1].tobytes() + bytes(3)
        words = np.ndarray((len(block) - 3,), "<u4", block, strides=(1,))
        for i, size in enumerate(GRAM_BYTES):
            own = words[: max(0, min(BLOCK_BYTES, len(words) - size + 1))]
            own = own & np.uint32(2 ** (8 * size) - 1)
            hashed = own * np.uint32(2654435761) >> np.uint32(32 - BUCKETS.bit_length() + 1)
            counts[i] += np.bincount(hashed, minlength=BUCKETS)
    found = np.sqrt(counts.ravel()).astype(np.float32)
    return found / max(1.0, float(np.linalg.norm(found)))


def linear_svm(x: np.ndarray, rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss over some ``rows`` of ``x``, by dual coordinate descent."""
    y = np.where(positive, 1.0, -1.0)
    cost = COST * len(y) / (2 * np.where(positive, positive.sum(), (~positive).sum()))  # classes weigh the same
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(y))
    curve = np.einsum("ij,ij->i", x, x)[rows] + 1 / (2 * cost)
    order = np.random.default_rng(SEED)
    for _ in range(EPOCHS):
        for i in order.permutation(len(y)):
            own = x[rows[i]]
            slope = y[i] * (own @ weights) - 1 + alpha[i] / (2 * cost[i])
            new = max(0.0, alpha[i] - slope / curve[i])
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * own
                alpha[i] = new
    return weights


@dataclass
class Duels:
    """One-versus-one machines between the names of one level."""

    names: list[str]
    weights: np.ndarray

    @classmethod
    def between(cls, centres: dict[str, np.ndarray], machines: dict[tuple[str, str], np.ndarray]) -> Duels:
        """Duels of all pairs of names. Two names so rare that no block had both are told apart by their mean texts."""
        pairs = combinations(sorted(centres), 2)
        weights = [machines[a, b] if (a, b) in machines else centres[a] - centres[b] for a, b in pairs]
        return cls(sorted(centres), np.array(weights, np.float32).reshape(-1, FEATURES))

    def winner(self, x: np.ndarray) -> tuple[str, float]:
        """The name that wins most duels (ties: the larger sum of margins, then the first by name), and
        the probability-like score of its closest duel."""
        margins = np.zeros((len(self.names), len(self.names)))
        for (i, j), m in zip(combinations(range(len(self.names)), 2), self.weights @ x):
            margins[i, j], margins[j, i] = m, -m
        best = max(range(len(self.names)), key=lambda i: ((margins[i] > 0).sum(), margins[i].sum(), -i))
        closest = np.delete(margins[best], best).min(initial=np.inf)
        return self.names[best], float(1 / (1 + np.exp(-4 * closest)))


@dataclass
class LanguageModel:
    families: Duels
    languages: dict[str, Duels]
    centres: dict[str, np.ndarray] = field(default_factory=dict)  # unit vector of each language's mean text

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The language, how sure it is among those learned, and the cosine between the text and that language's mean. A text
        in a language that was not learned may win its duels clearly, but resembles no mean."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        x = features(text)
        family, sure = self.families.winner(x)
        language, surer = self.languages[family].winner(x)
        return language, min(sure, surer), float(x @ self.centres[language])


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Machines between the families (``family`` is null) and between the languages of each family, for every block of texts.
    ``share`` is the number of texts on a machine's rarer side. Rows without ``other`` have a language's mean text."""
    x, langs = np.zeros((BLOCK_ROWS, FEATURES), np.float32), []

    def block() -> pa.RecordBatch:
        own, families = np.array(langs, object), np.array([FAMILY_OF.get(n, n) for n in langs], object)
        found = [(None, n, None, int((own == n).sum()), x[: len(own)].mean(axis=0, where=(own == n)[:, None])) for n in sorted(set(langs))]
        for family in (None, *sorted(set(families))):
            names = families if family is None else np.where(families == family, own, None)
            for one, other in combinations(sorted({n for n in names if n is not None}), 2):
                rows = np.flatnonzero((names == one) | (names == other))
                positive = names[rows] == one
                share = int(min(positive.sum(), (~positive).sum()))
                found.append((family, one, other, share, linear_svm(x[: len(own)], rows, positive)))
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.float32()))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["family", "one", "other", "share", "weights"])

    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
            x[len(langs)] = features(text.as_py())
            langs.append(lang)
            if len(langs) == BLOCK_ROWS:
                yield block()
                langs = []
    if langs:
        yield block()


def _labelled(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fits a model on all rows with a text and a language. A table without such rows gives a model that
    answers ``und``. The driver gets the finished machines only."""
    rows = _labelled(labelled, text_col, lang_col)
    blocks = max(1, ceil(rows.count() / BLOCK_ROWS))
    dealt = rows.where("text != ''").repartition(blocks).sortWithinPartitions("lang", "text")  # the same order in every run
    trained = dealt.mapInArrow(_trained, "family string, one string, other string, share bigint, weights array<float>")
    weights = trained.select("family", "one", "other", "share", F.posexplode("weights").alias("at", "weight"))
    mean = (F.sum(F.col("share") * F.col("weight")) / F.sum("share")).alias("weight")
    found: dict[tuple, np.ndarray] = {}
    for *key, at, weight in zip(*weights.groupBy("family", "one", "other", "at").agg(mean).toArrow().to_pydict().values()):
        found.setdefault(tuple(key), np.zeros(FEATURES, np.float32))[at] = weight

    centres = {one: v / max(float(np.linalg.norm(v)), 1e-9) for (_, one, other), v in sorted(found.items(), key=str) if other is None}
    members: dict[str, dict[str, np.ndarray]] = {}
    for name, centre in centres.items():
        members.setdefault(FAMILY_OF.get(name, name), {})[name] = centre

    def duels(family: str | None, means: dict[str, np.ndarray]) -> Duels:
        return Duels.between(means, {(a, b): v for (f, a, b), v in found.items() if f == family and b is not None})

    families = duels(None, {f: np.mean(list(own.values()), axis=0) for f, own in members.items()})
    return LanguageModel(families, {f: duels(f, own) for f, own in members.items()}, centres)


def least_likeness(labelled: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> float:
    """The likeness to their language's mean text that all but ``FOREIGN_SHARE`` of the labelled texts of ``SHORT_TEXT``
    characters or more reach, rounded down to a step. Every such text is counted."""
    shared = labelled.sparkSession.sparkContext.broadcast(model.centres)

    @F.arrow_udf("int")
    def step(texts: pa.Array, langs: pa.Array) -> pa.Array:
        likeness = (features(t.as_py()) @ shared.value[n] for t, n in zip(texts, langs.to_pylist()))
        return pa.array([int(LIKENESS_STEPS * v) for v in likeness], "int32")

    long = _labelled(labelled, text_col, lang_col).where(F.length("text") >= SHORT_TEXT)
    counts = sorted(long.groupBy(step("text", "lang").alias("step")).count().collect())
    below = np.cumsum([r["count"] for r in counts])
    return counts[int(np.searchsorted(below, FOREIGN_SHARE * (below[-1] - 1), "right"))]["step"] / LIKENESS_STEPS if counts else 0.0


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language`` of ``lang_pred`` (a learned language, or ``und`` for a
    null text or one without any letter), ``score`` and ``likeness`` to that language's mean text (both 0 to 1,
    0 for ``und``). Whole texts are read; rows, repeated ones too, are judged one by one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the number of languages only

    @F.arrow_udf("lang_pred string, score double, likeness double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(("string", "double", "double"))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "likeness"])

    return docs.withColumn("language", predict(F.col(text_col)))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document. The fifth of the documents whose CRC-32 of the id divides
    by five is held out of learning, to measure accuracy on."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 5 = 0"))
    model = fit(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "language.*")


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without those whose language can't be told: texts without a letter, and texts of ``SHORT_TEXT`` characters or
    more that resemble none of the languages stated in ``docs``, from which the model learns."""
    model = fit(docs, text_col, lang_col)
    least = least_likeness(docs, model, text_col, lang_col)
    judged = identify(docs.withColumnRenamed("language", "_language"), model, text_col)
    familiar = (F.col("language.likeness") >= least) | (F.length(text_col) < SHORT_TEXT)
    kept = judged.where((F.col("language.lang_pred") != UNDETERMINED) & familiar)
    return kept.drop("language").withColumnRenamed("_language", "language").select(*docs.columns)
