"""Set operations, folds, numbering and grids on small literal inputs."""

from pyspark.sql import functions as F

from quarry.operators.aggregates import array_ordered_difference, array_product, complete_grid, observe_counters
from quarry.operators.relational import intersect_distinct, number_rows, sort_by_length, subtract_rows, top_k, union_all

PAIRS = "k string, n int"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_set_operations_on_rows_with_nulls_and_repeats(spark):
    left = spark.createDataFrame([(None, 1), (None, 1), ("x", None), ("x", 2), ("X", 2)], PAIRS)
    right = spark.createDataFrame([(None, 1), ("x", None), ("x", None), ("y", 2)], PAIRS)
    nothing = left.limit(0)
    assert _rows(union_all(left, right.select("n", "k"))) == sorted(_rows(left) + _rows(right), key=str)
    assert _rows(intersect_distinct(left, right)) == [("x", None), (None, 1)]
    assert _rows(subtract_rows(left, right)) == [("X", 2), ("x", 2)]
    assert _rows(subtract_rows(left, right, on=["n"])) == []
    assert _rows(subtract_rows(left, nothing)) == _rows(left) and subtract_rows(nothing, right).count() == 0
    assert intersect_distinct(left, nothing).count() == 0


def test_sort_by_length_counts_characters_and_puts_null_first(spark):
    df = spark.createDataFrame([("ßß", 1), ("", 2), (None, 3), ("abc", 4), ("é", 5), ("zz", 0)], PAIRS)
    assert [r.n for r in sort_by_length(df, "k", F.col("n")).collect()] == [3, 2, 5, 0, 1, 4]


def test_folds_over_arrays(spark):
    df = spark.createDataFrame([([-2, 0, 9],), ([],), ([2**61, -(2**61)],), ([-8],)], "v array<bigint>")
    v = F.col("v").cast("array<decimal(38,0)>")
    rows = df.select(array_product(v).alias("p"), array_ordered_difference(v).alias("d")).collect()
    assert [(r.p, r.d) for r in rows] == [(0.0, -11), (None, None), (-(2.0**122), 2**62), (-8.0, -8)]


def test_number_rows_is_a_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    rows = number_rows(df, [F.col("k").desc()], "pos").collect()
    assert [r.pos for r in rows] == list(range(1, 5001))
    assert [r.k for r in rows] == list(range(4999, -1, -1))


def test_top_k_numbers_rows(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 9), ("d", 1)], "k string, n int")
    rows = top_k(df, [F.col("n").desc(), F.col("k")], 3).collect()
    assert [(r.rank, r.k) for r in rows] == [(1, "c"), (2, "a"), (3, "b")]


def test_complete_grid_fills_zero(spark):
    df = spark.createDataFrame(
        [("Regular", 1), ("Regular", 1), ("Short Sale", 2), ("Foreclosure", None)], "status string, bedrooms int"
    )
    rows = complete_grid(df, "bedrooms", "status", "listings").where(F.col("bedrooms").isNotNull()).collect()
    assert sorted((r.status, r.bedrooms, r.listings) for r in rows) == [
        ("Foreclosure", 1, 0), ("Foreclosure", 2, 0), ("Regular", 1, 2), ("Regular", 2, 0),
        ("Short Sale", 1, 0), ("Short Sale", 2, 1),
    ]


def test_observed_counters_see_rows_before_a_filter(spark):
    df = spark.createDataFrame([("Canada", 1.0), ("Canada", None), ("Peru", 2.0)], "country string, salary double")
    observed, obs = observe_counters(df, "quality", rows=F.count(F.lit(1)), missing=F.count_if(F.col("salary").isNull()))
    assert observed.where(F.col("country") == "Canada").count() == 2
    assert obs.get == {"rows": 3, "missing": 1}


def test_global_reductions_skip_nulls(spark):
    from quarry.operators.aggregates import ordered_difference, reduce_product, reduce_sum

    df = spark.createDataFrame([(30, -4), (10, 100), (20, None), (40, 25)], "pos int, v int").repartition(3)
    assert (reduce_sum(df, "v").first().total, reduce_product(df, "v").first().product) == (121, -10000.0)
    assert ordered_difference(df, "v", "pos").first().difference == 79
    empty = df.where("v > 900")
    assert [f(empty, "v").first()[0] for f in (reduce_sum, reduce_product)] == [None, None]


def test_window_helpers(spark):
    import datetime as dt

    from quarry.functions.numeric import threshold_flag
    from quarry.functions.time import seconds_between
    from quarry.operators.windows import partition_total, previous_value, running_sum

    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 5), ("a", 2, 1), ("b", 1, 7)], "k string, t int, v int")
    df = previous_value(df, ["k"], "t", "t", "prev_t")
    df = running_sum(df, ["k"], "t", "v", "run")
    df = partition_total(df, ["k"], "v", "total")
    rows = sorted((r.k, r.t, r.v, r.prev_t, r.run, r.total) for r in df.collect())
    assert [(k, t, run, total) for k, t, _, _, run, total in rows] == [
        ("a", 1, 10, 16), ("a", 2, 16, 16), ("a", 2, 16, 16), ("b", 1, 7, 7)
    ]
    assert [p for k, t, _, p, _, _ in rows if t == 1] == [None, None]
    ts = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 9, 30, 0, 100000), dt.datetime(2024, 1, 1, 9, 0, 0, 900000), 1800.0), (None, None, None)],
        "a timestamp, b timestamp, x double",
    )
    got = ts.select(seconds_between("a", "b").alias("d"), threshold_flag("x", 1800).alias("f")).collect()
    assert [(r.d, r.f) for r in got] == [(1800, 1), (None, 0)]


def test_top_k_of_fewer_rows(spark):
    df = spark.createDataFrame([("b", 2), (None, 1)], PAIRS)
    assert [(r.rank, r.n) for r in top_k(df, [F.col("k")], 5).collect()] == [(1, 1), (2, 2)]
    assert top_k(df.limit(0), [F.col("k")], 5).count() == 0


def test_word_counts_tell_case_and_span_lines(spark):
    from quarry.plans.prose import word_count_of

    lines = spark.createDataFrame([(1, 1, "Tin tin"), (2, 7, "tin"), (2, 8, "")], "doc_id bigint, line_no int, line string")
    assert {r.word: r["count"] for r in word_count_of(lines, "whitespace").collect()} == {"Tin": 1, "tin": 2}


def test_four_join_kinds_keep_one_key_column(spark):
    from quarry.plans.countries import country_join_of

    survey = spark.createDataFrame(
        [(1, "Peru", 41.5), (2, "Chad", None), (3, None, 5.0)], "respondent_id bigint, country string, salary_midpoint double"
    )
    airports = spark.createDataFrame([(1, "Chad"), (2, "Oman"), (3, None)], "airport_id bigint, country string")
    sizes = {how: country_join_of(survey, airports, how).count() for how in ["inner", "left", "right", "full"]}
    assert sizes == {"inner": 1, "left": 2, "right": 2, "full": 3}
    full = sorted(tuple(r) for r in country_join_of(survey, airports, "full").collect())
    assert full == [("Chad", 1, None, 1), ("Oman", None, None, 1), ("Peru", 1, 41.5, None)]
