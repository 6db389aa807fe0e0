"""Quality rules for documents: a table of thresholds compiled into one projection.

All measures and verdicts are built-in column functions, so the rules run inside the scan's own stage.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SPACE = r"[ \t-\r]+"  # ASCII white space
NOT_SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

# The most frequent function words of the languages the rules are meant for.
STOP_WORDS = (
    "the be to of and that have with is are was for in on it "  # English
    "der die das und ist nicht mit ein eine zu den von auf "  # German
    "le la les des et est une que dans pour en un de "  # French
    "el los las y es por con para del se"  # Spanish
).split()


class Rule(NamedTuple):
    """A measure and the range in which a document is kept; null leaves a side open."""

    measure: str
    least: float | None
    most: float | None


RULES = [
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.01, None),
    Rule("dup_line_share", None, 0.5),
]


MEASURES = {
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "stop_word_share": "n_stop_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeated_share": "n_repeat_words / n_words",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words that lie in a window of ``width`` words found at least twice in the array.

    Windows are sorted together with their positions, so equal ones become neighbours, and any text
    takes n log n steps."""

    def positions(starts: Column) -> Column:
        return F.transform(starts, lambda s: F.sequence(s, s + (width - 1)))

    def covered(ordered: Column) -> Column:
        same = lambda window, other: F.get(ordered, other)["hash"] == window["hash"]
        repeated = F.transform(ordered, lambda w, k: F.when(same(w, k - 1) | same(w, k + 1), w["start"]))
        return let(F.array_compact(repeated), lambda starts: F.size(F.array_distinct(F.flatten(positions(starts)))))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - width),
        lambda i: F.struct(F.xxhash64(*(words[i + k] for k in range(width))).alias("hash"), i.alias("start")),
    )
    return F.when(F.size(words) > width, let(F.array_sort(windows), covered)).otherwise(0)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``counts`` of whole-text counts. A null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.regexp_replace(text, SPACE, "")),
            "n_symbols": F.length(F.regexp_replace(text, NOT_SYMBOLS, "")),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": repeated_window_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))),
            "n_lines": F.size(lines),
        }
        return F.struct(*(c.cast("bigint").alias(name) for name, c in found.items()))

    return docs.withColumn("counts", let(F.array_remove(F.split(text, SPACE), ""), counts))


def passes(rules: list[Rule]) -> str:
    """SQL condition that a document with words keeps to every rule."""
    sides = [(r, sign, bound) for r in rules for sign, bound in ((">=", r.least), ("<=", r.most)) if bound is not None]
    return " and ".join(f"{MEASURES[r.measure]} {sign} {bound}" for r, sign, bound in sides) or "true"


def judge(docs: DataFrame, text_col: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with its counts as columns, ``base_failed`` (too short, or more than half of the words in
    repeated windows) and ``kept``, the verdict of all rules. Columns of these names are replaced."""
    found = measured(docs, text_col)
    counts = found.schema["counts"].dataType.names
    found = found.withColumns({name: F.col("counts")[name] for name in counts}).drop("counts")
    failed = F.expr(f"n_words < {MIN_WORDS} or n_repeat_words > {MAX_REPEATED_SHARE} * n_words")
    return found.withColumn("base_failed", failed).withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.expr(passes(rules))))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document of the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return judge(docs).drop("text")
