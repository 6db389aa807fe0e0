"""Tokenizers and word jobs on invented lines, checked against plain Python versions of the rules."""

import os
import re

from pyspark.sql import functions as F

from quarry.functions.text import python_tuple_line, tokenize_space, tokenize_whitespace, tokenize_words
from quarry.plans import prose

LINES = [
    "",
    "   ",
    " lead and  inner  ",
    "tab\tinside  word",
    "The the THE",
    "don't can’t x²y café",
    "é combining",
    "no break space",
    "trailing spaces   ",
]


def _python_space(line):
    parts = line.split(" ")
    while parts and parts[-1] == "" and line != "":
        parts.pop()
    return [""] if line == "" else parts



def test_space_tokenizer_follows_java_split(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    got = [r[0] for r in df.select(tokenize_space("line")).collect()]
    assert got == [_python_space(s) for s in LINES]


def test_whitespace_tokenizer(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    got = [r[0] for r in df.select(tokenize_whitespace("line")).collect()]
    assert got == [re.findall(r"[^ \t\n\x0b\f\r]+", s) for s in LINES]


def test_word_tokenizer_uses_unicode_letters_and_numbers(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    got = [r[0] for r in df.select(tokenize_words("line")).collect()]
    assert got[4] == ["The", "the", "THE"]
    assert got[5] == ["don't", "can", "t", "x²y", "café"]
    assert got[6] == ["e", "combining"]


def test_python_tuple_lines(spark):
    df = spark.createDataFrame([("word", 3), ("don't", 1)], "word string, count bigint")
    assert [r[0] for r in df.select(python_tuple_line("word", "count")).collect()] == ["('word', 3)", "(\"don't\", 1)"]


def test_ranked_counts_include_the_empty_token(spark):
    df = spark.createDataFrame([(1, 1, s) for s in ["b a", "", "a  a"]], "doc_id bigint, line_no int, line string")
    rows = [(r.rank, r.word, r["count"]) for r in prose.word_count_ranked_of(df).collect()]
    assert rows == [(1, "a", 3), (2, "", 2), (3, "b", 1)]


def test_top_words_per_document(spark):
    df = spark.createDataFrame(
        [(1, 1, "b b a a c"), (1, 2, "d"), (2, 1, "z"), (3, 1, "...")], "doc_id bigint, line_no int, line string"
    )
    rows = [(r.doc_id, r.rank, r.word, r["count"]) for r in prose.top_words_per_document_of(df).orderBy("doc_id", "rank").collect()]
    assert rows == [(1, 1, "a", 2), (1, 2, "b", 2), (1, 3, "c", 1), (2, 1, "z", 1)]


def test_alphabetical_file_is_in_order(spark, scratch_dir):
    lines = spark.createDataFrame([(1, 1, "b a A 1 don't a")], "doc_id bigint, line_no int, line string")
    counts = prose.word_count_alphabetical_of(lines)
    out = os.path.join(scratch_dir, "words")
    counts.select(python_tuple_line("word", "count").alias("v")).write.text(out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text.splitlines() == ["('1', 1)", "('A', 1)", "('a', 2)", "('b', 1)", "(\"don't\", 1)"]
    assert [r.position for r in counts.collect()] == [1, 2, 3, 4, 5]


def test_line_stats(spark):
    df = spark.createDataFrame([(1, 1, ""), (1, 2, " \t"), (2, 1, "é")], "doc_id bigint, line_no int, line string")
    r = prose.text_line_stats_of(df).first()
    assert (r.lines, r.empty_lines, r.blank_lines, r.chars, r.utf8_bytes, r.documents) == (3, 1, 1, 3, 4, 2)


def test_lines_containing_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 1, "A T"), (1, 2, "at"), (1, 3, "á")], "doc_id bigint, line_no int, line string")
    r = prose.lines_containing_of(df).first()
    assert (r.lines_with_a, r.lines_with_t) == (1, 1)


def test_words_by_length_counts_code_points(spark):
    df = spark.createDataFrame([(1, 1, "bb a x² aa")], "doc_id bigint, line_no int, line string")
    rows = [(r.position, r.word, r.length) for r in prose.words_by_length_of(df).collect()]
    assert rows == [(1, "a", 1), (2, "aa", 2), (3, "bb", 2), (4, "x²", 2)]
    assert F is not None
