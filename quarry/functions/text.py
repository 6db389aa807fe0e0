"""Tokenizers and string helpers.

Each tokenizer returns an ``array<string>`` column; ``explode`` it for one row per token, or fold it
with higher-order functions to stay within the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters, Unicode numbers, underscore and the ASCII apostrophe.
WORD_PATTERN = r"[\p{L}\p{N}_']+"
# Maximal runs of characters that are not ASCII whitespace (space, tab, LF, VT, FF, CR); Java's \S.
NON_WHITESPACE_PATTERN = r"[^ \t\n\u000B\f\r]+"
# An integer token: optional sign, then ASCII digits only.
INTEGER_TOKEN_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize_space(line: str | Column) -> Column:
    """Split on the single space U+0020 the way Java's ``String.split(" ")`` does: leading and inner
    empty tokens are kept, trailing ones dropped; an empty line gives one empty token and a line of
    only spaces gives none. Tabs stay inside tokens."""
    c = _col(line)
    trimmed = F.rtrim(c)  # Spark's rtrim removes U+0020 only
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def tokenize_whitespace(line: str | Column) -> Column:
    """Maximal runs of non-ASCII-whitespace characters; punctuation stays attached."""
    return F.regexp_extract_all(_col(line), F.lit(NON_WHITESPACE_PATTERN), 0)


def tokenize_words(line: str | Column) -> Column:
    """Maximal runs of Unicode letters, numbers, underscore and ASCII apostrophe; anything else,
    curly apostrophes included, separates. No case folding."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def integer_texts(line: str | Column) -> Column:
    """Whitespace tokens that are optional-sign ASCII integers of any length, as written."""
    return F.filter(tokenize_whitespace(line), lambda t: t.rlike(INTEGER_TOKEN_PATTERN))


def integer_tokens(line: str | Column) -> Column:
    """Whitespace tokens that are optional-sign ASCII integers, as exact ``decimal(38,0)`` values in
    written order (wider than 64 bits, so no token overflows before it is summed)."""
    return F.transform(integer_texts(line), lambda t: t.cast("decimal(38,0)"))


def non_integer_token_count(line: str | Column) -> Column:
    tokens = tokenize_whitespace(line)
    return F.size(F.filter(tokens, lambda t: ~t.rlike(INTEGER_TOKEN_PATTERN)))


def byte_length(c: str | Column) -> Column:
    """UTF-8 encoded size in bytes."""
    return F.octet_length(_col(c))


def first_token(c: str | Column) -> Column:
    """Text before the first space (all of it when there is none), untrimmed; null for null or ''."""
    s = _col(c)
    return F.when(s != "", F.substring_index(s, " ", 1))


def strip_ascii_whitespace(c: str | Column) -> Column:
    """Removes every ASCII whitespace character; null reads as the empty string."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[ \t\n\u000B\f\r]", "")


def prefixes(c: str | Column) -> Column:
    """Every prefix of the string, shortest first; empty array for the empty string."""
    s = _col(c)
    return F.when(
        F.length(s) > 0,
        F.transform(F.sequence(F.lit(1), F.length(s)), lambda i: F.substring(s, 1, i)),
    ).otherwise(F.array().cast("array<string>"))


def prefixes_before_spaces(c: str | Column) -> Column:
    """For each space in the string, the text before it: the keys ``k`` for which the string starts
    with ``k`` followed by a space. Used to turn a starts-with condition into an equi-join."""
    parts = F.split(_col(c), " ")
    return F.when(
        F.size(parts) > 1,
        F.transform(
            F.sequence(F.lit(1), F.size(parts) - 1),
            lambda j: F.array_join(F.slice(parts, 1, j), " "),
        ),
    ).otherwise(F.array().cast("array<string>"))


def python_tuple_line(word: str | Column, count: str | Column) -> Column:
    """Renders ``('word', 3)`` the way Python prints a (str, int) tuple of a word token: single quotes,
    or double quotes when the word holds an apostrophe."""
    w = _col(word)
    quoted = F.when(w.contains("'"), F.concat(F.lit('"'), w, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), w, F.lit("'"))
    )
    return F.concat(F.lit("("), quoted, F.lit(", "), _col(count).cast("string"), F.lit(")"))
