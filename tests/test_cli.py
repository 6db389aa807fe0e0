"""The command-line runner resolves jobs by name and writes their result."""

import os

import pytest

from quarry.__main__ import resolve, run
from quarry.plans import prose
from tests.compare import data_dir


def test_resolve():
    assert resolve("prose.word_count_regex") is prose.word_count_regex
    for bad in ["prose", "nope.thing", "prose._lines", "prose.missing"]:
        with pytest.raises(ValueError):
            resolve(bad)


def test_run_writes_the_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "words")
    result = run(spark, "prose.word_count_regex", data_dir("sf0.001"), out, "csv")
    assert spark.read.option("header", "true").csv(out).count() == result.count()
