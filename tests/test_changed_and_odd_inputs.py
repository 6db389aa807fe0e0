"""Jobs on inputs that change between runs, are empty, or hold values at the edge of a type. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.numeric import plain_double_text
from quarry.functions.time import parse_timestamp
from quarry.operators.aggregates import complete_grid
from quarry.plans import access_log, numbers, prose, server_logs

LINE = (
    '2026-03-02T00:10:27.458018Z shop 10.0.0.{n}:4000 10.1.0.1:80 0.1 0.2 0.3 200 200 5 70 '
    '"GET https://shop.example:443/a HTTP/1.1" "agent" - -'
)
LOG = "log_file string, line_no bigint, line string"


def test_saved_log_follows_its_input(spark, scratch_dir):
    path = f"{scratch_dir}/access_log.parquet"
    log = lambda n: spark.createDataFrame([("f", i, LINE.format(n=i)) for i in range(n)], LOG)
    hits = lambda: access_log.bytes_sent_total(spark, scratch_dir).first().hits
    log(0).write.parquet(path)
    assert hits() == 0
    log(3).write.mode("append").parquet(path)
    assert hits() == 3 and hits() == 3
    log(2).write.mode("overwrite").parquet(path)
    assert hits() == 2


def test_instants_need_date_and_zone(spark):
    texts = ["2026-03-02T00:10:27.458018Z", "10:00", "2026-03-02T00:10:27", "2026-03-02T24:10:27Z", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t").isNotNull().alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, False, False, False, False]


def test_integers_of_any_length_and_line_separators(spark):
    lines = spark.createDataFrame([(1, "2 " + "1" * 40), (2, "7\u2028 3")], "line_id bigint, line string")
    assert [r.product for r in numbers.numbers_product_of(lines).orderBy("line_id").collect()] == [2 * float("1" * 40), 3.0]


def test_counts_of_empty_tables_are_zero(spark):
    lines = spark.createDataFrame([], "line_id bigint, doc_id bigint, line string")
    assert numbers.sum_numbers_in_text_of(lines).select("integers", "bad_tokens").first() == (0, 0)
    assert prose.text_line_stats_of(lines).select("chars", "utf8_bytes").first() == (0, 0)


def test_server_time_outside_the_calendar(spark):
    rows = [(dt.date(2026, 7, 1), "f", 1, "host\t-\t99999999999999999\tGET\t/\t200\t5")]
    valid, _ = server_logs.parse_server_log(spark.createDataFrame(rows, "log_day date, log_file string, line_no int, line string"))
    assert valid.select("time", "ts").first() == (99999999999999999, None)


def test_large_doubles_in_plain_decimal(spark):
    rows = spark.createDataFrame([(1e21,), (-1.25e30,), (145000.0,), (1.5e8,)], "x double").select(plain_double_text("x").alias("t"))
    assert [r.t for r in rows.collect()] == ["1" + "0" * 21 + ".0", "-125" + "0" * 28 + ".0", "145000.0", "150000000.0"]


def test_grid_keeps_values_that_differ_in_case_or_match_a_column(spark):
    rows = spark.createDataFrame([("Sold", 1), ("sold", 2), ("rooms", 1)], "state string, rooms int")
    grid = {(r.state, r.rooms): r.n for r in complete_grid(rows, "rooms", "state", "n").where(F.col("n") > 0).collect()}
    assert grid == {("Sold", 1): 1, ("sold", 2): 1, ("rooms", 1): 1}
    assert complete_grid(rows, "rooms", "state", "n").count() == 6
