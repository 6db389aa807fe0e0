"""Write-then-read round trips for the file readers and writers, each in a fresh folder."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.sources import files


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_lines_round_trip_keeps_blank_lines(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "  c")], "n int, line string").orderBy("n")
    out = os.path.join(scratch_dir, "lines")
    files.write_single_file(df, F.col("line"), out)
    assert [r.value for r in files.read_lines(spark, out).collect()] == ["a b", "", "  c"]
    with pytest.raises(AnalysisException):
        files.write_lines(df, F.col("line"), out)


def test_quoted_csv_keeps_commas_and_doubled_quotes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "airports.csv")  # made-up rows
    _write(path, '1,"Big, Airport","Town ""X""",United States\n2,Small,,Peru\n')
    df = files.read_quoted_csv(spark, path, "id int, name string, city string, country string")
    rows = [tuple(r) for r in df.orderBy("id").collect()]
    assert rows == [(1, "Big, Airport", 'Town "X"', "United States"), (2, "Small", None, "Peru")]


def test_delimited_without_quoting(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log.tsv")
    _write(path, 'host\tbytes\nh1\t"5"\nh2\t\n')
    df = files.read_delimited(spark, path, "\t", "host string, bytes string")
    assert [tuple(r) for r in df.collect()] == [("host", "bytes"), ("h1", '"5"'), ("h2", None)]


def test_header_csv_with_and_without_inference(spark, scratch_dir):
    path = os.path.join(scratch_dir, "houses.csv")
    _write(path, "MLS,Price SQ Ft\n1,2.5\n2,3\n")
    plain = files.read_header_csv(spark, path)
    typed = files.read_header_csv(spark, path, infer=True)
    assert plain.schema["Price SQ Ft"].dataType.typeName() == "string"
    assert typed.schema["Price SQ Ft"].dataType.typeName() == "double"
    assert [r["Price SQ Ft"] for r in typed.orderBy("MLS").collect()] == [2.5, 3.0]


def test_append_sorted_parquet_and_literal_table(spark, scratch_dir):
    out = os.path.join(scratch_dir, "sorted")
    first = files.literal_table(spark, [("b", 2), ("a", 1)], "k string, v int")
    files.append_sorted_parquet(first, ["k"], out)
    files.append_sorted_parquet(files.literal_table(spark, [("c", 3)], "k string, v int"), ["k"], out)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_materialize_once_builds_only_when_missing(spark, scratch_dir):
    out = os.path.join(scratch_dir, "table")
    calls = []

    def build(path):
        calls.append(path)
        files.literal_table(spark, [(1,)], "x int").write.parquet(path)

    assert files.materialize_once(spark, out, build).count() == 1
    assert files.materialize_once(spark, out, build).count() == 1
    assert len(calls) == 1


def test_log_files_are_numbered_per_file(spark, scratch_dir):
    from quarry.plans.access_log import parse_access_log

    folder = os.path.join(scratch_dir, "logs")
    os.makedirs(folder)
    # made-up log lines
    good = (
        '2024-01-01T09:00:00.250000Z shop 192.0.2.1:40000 10.0.0.1:80 0.1 0.2 0.3 200 200 0 512 '
        '"GET https://example.com:443/a HTTP/1.1" "Agent/1.0" - -'
    )
    _write(os.path.join(folder, "00.log"), f"{good}\n\n{good}\r\n")
    _write(os.path.join(folder, "01.log"), "\n")
    _write(os.path.join(folder, "02.log"), "")
    rows = sorted((os.path.basename(r.log_file), r.line_no, r.line) for r in files.read_log_files(spark, folder).collect())
    assert rows == [("00.log", 1, good), ("00.log", 2, ""), ("00.log", 3, good), ("01.log", 1, "")]
    assert parse_access_log(files.read_log_files(spark, folder)).count() == 2
