"""Result comparison for tests: Spark rows against DuckDB rows, as multisets or in order."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "access_log", "server_log", "airports", "houses", "survey_responses", "makerspaces",
    "postcode_areas", "text_lines", "number_lines", "web_captures",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(f"{float(v):.9g}")
    return v


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, base_dir: str, sql: str, ordered: bool = False) -> None:
    names, expected = duckdb_rows(base_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    actual = normalized(spark_df.collect())
    expected = normalized(expected)
    if ordered:
        assert actual == expected, _diff(actual, expected)
    else:
        ca, ce = Counter(actual), Counter(expected)
        assert ca == ce, _diff(list((ca - ce).elements()), list((ce - ca).elements()))


def _diff(only_actual, only_expected) -> str:
    return f"only in Spark ({len(only_actual)}): {only_actual[:5]}\nonly in DuckDB ({len(only_expected)}): {only_expected[:5]}"
