"""Operators that know rows by their place in a file, whatever the number of tasks. All rows are made up."""

import random

import pytest

from quarry.llm import repeats, simhash

SPLITS = ["spark.sql.files.minPartitionNum", "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]


@pytest.fixture(scope="module")
def table(spark):
    """Three files with copies, and columns named like those that the operators add."""
    rnd = random.Random(1)
    texts = [" ".join(str(rnd.randint(0, 9999)) for _ in range(100)) for _ in range(60)]
    rows = [(i, t, len(t or ""), i, i, "x") for i, t in enumerate([*texts, *texts[:30], None, ""])]
    path = f"{spark.conf.get('spark.checkpoint.dir')}/rows ü%"
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, _row int, _file int, repeats string")
    frame.repartitionByRange(3, "doc_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("operator", [simhash.keep_one_of_each, repeats.without_repeats, lambda d: repeats.remove_repeats(d, name="cut")])
def test_results_do_not_depend_on_how_files_are_split(spark, table, operator):
    one = operator(table)
    before = {k: spark.conf.get(k) for k in SPLITS if k != SPLITS[0]}
    for key, value in zip(SPLITS, ("40", "3000", "0")):
        spark.conf.set(key, value)
    try:
        many = sorted(one.collect(), key=str)
        again = sorted(operator(table).collect(), key=str)
    finally:
        spark.conf.unset(SPLITS[0])
        for key, value in before.items():
            spark.conf.set(key, value)
    assert many and many == again and one.columns[: len(table.columns)] == table.columns
    assert all(r.doc_id == r._row == r._file and r.repeats == "x" for r in many)


def test_copies_go_and_repeats_are_cut(table):
    kept = {r.doc_id for r in simhash.keep_one_of_each(table).collect()}
    assert kept == {*range(60), 90}
    left = {r.doc_id: r.text for r in repeats.without_repeats(table, min_bytes=250).collect()}
    assert all(left[i] == "" for i in [*range(30), *range(60, 90), 91]) and all(len(left[i]) > 300 for i in range(30, 60)) and left[90] is None
    assert repeats.remove_repeats(table).columns == ["doc_id", "text", "n_chars", "_row", "_file", "repeats"]


def test_shorter_strings_than_the_standard_length(spark):
    rnd = random.Random(2)
    words = lambda n: " ".join(str(rnd.randint(1000, 9999)) for _ in range(n))
    passage = words(52)  # 259 bytes
    path = f"{spark.conf.get('spark.checkpoint.dir')}/short-passages"
    rows = [(i, f"{words(40)} {passage} {words(40)}", 0) for i in range(8)]
    spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint").write.mode("overwrite").parquet(path)
    docs = spark.read.parquet(path)
    assert all(passage in r.text for r in repeats.without_repeats(docs).collect())
    assert all(385 <= r.n_chars <= 398 and passage[:40] not in r.text for r in repeats.without_repeats(docs, min_bytes=250).collect())
