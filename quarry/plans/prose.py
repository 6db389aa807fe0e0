"""Word statistics over prose lines under three tokenizers (single space, ASCII whitespace runs,
Unicode word runs), with rankings, per-document top words and line statistics.

Frequencies are heavily skewed (a few words dominate), which partial aggregation absorbs: each task
counts its own tokens before the shuffle, so a hot word moves as one partial count per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import python_tuple_line, tokenize_space, tokenize_whitespace, tokenize_words
from quarry.operators.relational import number_rows
from quarry.session import saved_path
from quarry.sources.files import write_lines
from quarry.sources.tables import read_table, table_path

TOKENIZERS = {"space": tokenize_space, "whitespace": tokenize_whitespace, "regex": tokenize_words}


def tokens_of(lines: DataFrame, tokenizer: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token (column ``word``), optionally carrying ``keep`` columns."""
    split = TOKENIZERS[tokenizer](F.col("line"))
    return lines.select(*keep, F.explode(split).alias("word"))


def word_count_of(lines: DataFrame, tokenizer: str) -> DataFrame:
    """Case-sensitive token frequencies."""
    return tokens_of(lines, tokenizer).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_ranked_of(lines: DataFrame) -> DataFrame:
    """Space-token frequencies numbered by count descending, then word; the empty token included."""
    ranked = number_rows(word_count_of(lines, "space"), [F.col("count").desc(), F.col("word").asc()], "rank")
    return ranked.select("rank", "word", "count")


def word_count_alphabetical_of(lines: DataFrame) -> DataFrame:
    """Word-token frequencies numbered in code-point order of the word."""
    ordered = number_rows(word_count_of(lines, "regex"), [F.col("word").asc()], "position")
    return ordered.select("position", "word", "count")


def lines_containing_of(lines: DataFrame, needles: tuple[str, str] = ("a", "t")) -> DataFrame:
    a, t = needles
    return lines.agg(
        F.count_if(F.col("line").contains(a)).alias(f"lines_with_{a}"),
        F.count_if(F.col("line").contains(t)).alias(f"lines_with_{t}"),
    )


def distinct_word_count_of(lines: DataFrame) -> DataFrame:
    """Token total and distinct tokens; the distinct count is an exact two-phase aggregation."""
    return tokens_of(lines, "regex").agg(
        F.count(F.lit(1)).alias("words"), F.count_distinct("word").alias("distinct_words")
    )


def words_by_length_of(lines: DataFrame) -> DataFrame:
    distinct = tokens_of(lines, "regex").select("word").distinct().withColumn("length", F.length("word"))
    ordered = number_rows(distinct, [F.col("length").asc(), F.col("word").asc()], "position")
    return ordered.select("position", "word", F.col("length").cast("int"))


def top_words_per_document_of(lines: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` words per document by count, ties by word. The rank filter lets Spark insert a
    partial per-document limit before the shuffle, so only k candidates per document and task move."""
    counts = tokens_of(lines, "regex", keep=("doc_id",)).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("doc_id").orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("doc_id", F.col("rank").cast("int"), "word", "count")


def document_term_weights_of(lines: DataFrame) -> DataFrame:
    """Every word of every document with its count there, the number of documents that hold it and
    ``count * ln(all documents / documents that hold it)``."""
    counts = tokens_of(lines, "regex", keep=("doc_id",)).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("count"))
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    total = lines.agg(F.count_distinct("doc_id")).scalar()
    weight = F.col("count") * F.log(total / F.col("documents"))
    return counts.join(holders, "word").select("doc_id", "word", "count", "documents", weight.alias("weight"))


def text_line_stats_of(lines: DataFrame) -> DataFrame:
    line: Column = F.col("line")
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.length(line) == 0).alias("empty_lines"),
        F.count_if((F.length(line) > 0) & line.rlike(r"^[ \t]+$")).alias("blank_lines"),
        F.coalesce(F.sum(F.length(line)), F.lit(0)).cast("bigint").alias("chars"),
        F.coalesce(F.sum(F.octet_length(line)), F.lit(0)).cast("bigint").alias("utf8_bytes"),
        F.count_distinct("doc_id").alias("documents"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over the tables under base_dir.


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def word_count_space(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_of(_lines(spark, base_dir), "space")


def word_count_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_of(_lines(spark, base_dir), "whitespace")


def word_count_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_of(_lines(spark, base_dir), "regex")


def word_count_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_ranked_of(_lines(spark, base_dir))


def word_count_alphabetical(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Returns the numbered counts and writes them, in order, as ``('word', count)`` lines into a new
    folder under ``output_dir`` (default: the reports area of the work folder)."""
    result = word_count_alphabetical_of(_lines(spark, base_dir))
    root = output_dir or saved_path(spark, "reports", "word_count_alphabetical", table_path(base_dir, "text_lines"))
    write_lines(result, python_tuple_line("word", "count"), f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}")
    return result


def lines_containing(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines_containing_of(_lines(spark, base_dir))


def distinct_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_word_count_of(_lines(spark, base_dir))


def words_by_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return words_by_length_of(_lines(spark, base_dir))


def top_words_per_document(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words_per_document_of(_lines(spark, base_dir))


def text_line_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_line_stats_of(_lines(spark, base_dir))


def document_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return document_term_weights_of(_lines(spark, base_dir))


# Reference SQL (DuckDB dialect, tables as views).
_SPACE_TOKENS_SQL = """
SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM text_lines
"""
_WHITESPACE_TOKENS_SQL = r"SELECT unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS word FROM text_lines"
_WORD_TOKENS_SQL = r"SELECT doc_id, unnest(regexp_extract_all(line, '[\p{L}\p{N}_'']+')) AS word FROM text_lines"
WORD_COUNT_SPACE_SQL = f"SELECT word, count(*) AS count FROM ({_SPACE_TOKENS_SQL}) GROUP BY word"
WORD_COUNT_WHITESPACE_SQL = f"SELECT word, count(*) AS count FROM ({_WHITESPACE_TOKENS_SQL}) GROUP BY word"
WORD_COUNT_REGEX_SQL = f"SELECT word, count(*) AS count FROM ({_WORD_TOKENS_SQL}) GROUP BY word"
WORD_COUNT_RANKED_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count
FROM ({WORD_COUNT_SPACE_SQL}) ORDER BY rank
"""
WORD_COUNT_ALPHABETICAL_SQL = f"""
SELECT row_number() OVER (ORDER BY word) AS position, word, count FROM ({WORD_COUNT_REGEX_SQL}) ORDER BY position
"""
LINES_CONTAINING_SQL = """
SELECT count(*) FILTER (WHERE contains(line, 'a')) AS lines_with_a, count(*) FILTER (WHERE contains(line, 't')) AS lines_with_t
FROM text_lines
"""
DISTINCT_WORD_COUNT_SQL = f"SELECT count(*) AS words, count(DISTINCT word) AS distinct_words FROM ({_WORD_TOKENS_SQL})"
WORDS_BY_LENGTH_SQL = f"""
SELECT row_number() OVER (ORDER BY length(word), word) AS position, word, CAST(length(word) AS INTEGER) AS length
FROM (SELECT DISTINCT word FROM ({_WORD_TOKENS_SQL})) ORDER BY position
"""
TOP_WORDS_PER_DOCUMENT_SQL = f"""
SELECT doc_id, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT doc_id, word, count, row_number() OVER (PARTITION BY doc_id ORDER BY count DESC, word) AS rank
  FROM (SELECT doc_id, word, count(*) AS count FROM ({_WORD_TOKENS_SQL}) GROUP BY ALL)
) WHERE rank <= 3
"""
TEXT_LINE_STATS_SQL = r"""
SELECT count(*) AS lines, count(*) FILTER (WHERE length(line) = 0) AS empty_lines,
       count(*) FILTER (WHERE length(line) > 0 AND regexp_full_match(line, '[ \t]+')) AS blank_lines,
       CAST(sum(length(line)) AS BIGINT) AS chars, CAST(sum(strlen(line)) AS BIGINT) AS utf8_bytes,
       count(DISTINCT doc_id) AS documents
FROM text_lines
"""
DOCUMENT_TERM_WEIGHTS_SQL = f"""
SELECT doc_id, word, count, count(*) OVER (PARTITION BY word) AS documents,
       count * ln((SELECT count(DISTINCT doc_id) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM (SELECT doc_id, word, count(*) AS count FROM ({_WORD_TOKENS_SQL}) GROUP BY doc_id, word)
"""
