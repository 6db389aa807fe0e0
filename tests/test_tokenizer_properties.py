"""Tokenizers against plain Python versions of their rules on random text."""

import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.text import integer_tokens, tokenize_space, tokenize_whitespace, tokenize_words

# ASCII letters, digits, apostrophes (straight and curly), every ASCII whitespace, punctuation,
# accented and combining letters, superscript and Arabic-Indic digits, no-break space and CJK.
ALPHABET = list("ab Z9_'\u2019\t\n\x0b\f\r-.,+\u00e9\u0301\u00b2\u00df\u00a0\u2014\u4e2d\u0627\u0661")
TEXT = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=30), min_size=1, max_size=60)


def java_space_split(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=TEXT)
def test_tokenizers_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.orderBy("i").select(
        tokenize_space("line"), tokenize_whitespace("line"), tokenize_words("line"), integer_tokens("line")
    ).collect()
    for line, (space, white, words, ints) in zip(lines, rows):
        assert space == java_space_split(line)
        assert white == re.findall(r"[^ \t\n\x0b\f\r]+", line)
        assert words == regex.findall(r"[\p{L}\p{N}_']+", line)
        assert [int(x) for x in ints] == [int(t) for t in white if re.fullmatch(r"[+-]?[0-9]+", t)]
