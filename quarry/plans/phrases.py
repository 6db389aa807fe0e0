"""Phrase search in the prose through saved word positions, so that no search reads the text again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import tokenize_words
from quarry.session import saved_path
from quarry.sources.files import input_stamp, materialize_once
from quarry.sources.tables import read_table, table_path

PHRASES = ("of the", "it is", "and to the")
BLOCK_LINES = 1000


def word_positions_of(lines: DataFrame) -> DataFrame:
    """Every word in lower case with its place among the words of its document, counted on through its lines from 0.

    Words are counted per line, then per block of lines, so the running sums of a long document go over its blocks and over
    the lines of one block."""
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    words = lines.select("doc_id", "line_no", block.alias("block"), F.transform(tokenize_words("line"), F.lower).alias("words"))
    blocks = words.groupBy("doc_id", "block").agg(F.sum(F.size("words")).alias("n"))
    before = lambda keys, order, n: F.coalesce(F.sum(n).over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("doc_id", "block", before(["doc_id"], "block", "n").alias("first"))
    placed = words.withColumn("in_block", before(["doc_id", "block"], "line_no", F.size("words"))).join(blocks, ["doc_id", "block"])
    each = placed.select("doc_id", "line_no", (F.col("first") + F.col("in_block")).alias("start"), F.posexplode("words").alias("i", "word"))
    return each.select("word", "doc_id", (F.col("start") + F.col("i")).alias("position"), "line_no")


def find_phrases(positions: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Documents in which the words of a phrase follow one another, how often, and the line in which the first one begins.

    Each word of a phrase points to where the phrase would begin; it does where all of them agree. Only the positions of
    the words asked for are read."""
    spark = positions.sparkSession
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.withColumn("words", F.transform(tokenize_words("phrase"), F.lower)).where("size(words) > 0")
    asked = asked.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("i", "word"))
    known = [r.word for r in asked.select("word").distinct().collect()]  # of the phrases, not of the text
    places = positions.where(F.col("word").isin(known)).join(F.broadcast(asked), "word")
    starts = places.groupBy("phrase", "size", "doc_id", (F.col("position") - F.col("i")).alias("start"))
    found = starts.agg(F.count("*").alias("n"), F.min("line_no").alias("line_no")).where("n = size")
    return found.groupBy("phrase", "doc_id").agg(F.count("*").alias("occurrences"), F.min("line_no").alias("first_line"))


def phrase_search(spark: SparkSession, base_dir: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Answers from the saved positions, which are built when there are none for the text as it is now."""
    source = table_path(base_dir, "text_lines")
    positions = word_positions_of(read_table(spark, base_dir, "text_lines"))
    path = saved_path(spark, "tables", "word_positions-1", source, input_stamp(spark, source))
    save = lambda folder: positions.orderBy("word", "doc_id", "position").write.parquet(folder)
    return find_phrases(materialize_once(spark, path, save, schema=positions.schema), phrases)


# Reference SQL (DuckDB dialect, tables as views): each word next to those after it.
PHRASE_SEARCH_SQL = f"""
WITH l AS (SELECT doc_id, line_no, unnest(regexp_extract_all(lower(line), '[\\p{{L}}\\p{{N}}_'']+')) AS word,
                  generate_subscripts(regexp_extract_all(lower(line), '[\\p{{L}}\\p{{N}}_'']+'), 1) AS i FROM text_lines),
w AS (SELECT *, lead(word) OVER d AS second, lead(word, 2) OVER d AS third FROM l WINDOW d AS (PARTITION BY doc_id ORDER BY line_no, i)),
f AS (SELECT unnest(['of the', 'it is', 'and to the']) AS phrase, * FROM w)
SELECT phrase, doc_id, count(*) AS occurrences, min(line_no) AS first_line FROM f
WHERE phrase IN (word || ' ' || second, word || ' ' || second || ' ' || third) GROUP BY phrase, doc_id
"""
