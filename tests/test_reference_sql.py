"""Every query that has reference SQL beside it must return the same rows as that SQL run by DuckDB,
on the regular tables and on the small tables full of nulls, repeats and repeated keys."""

import pytest

from quarry.plans import access_log, airports, countries, houses, makerspaces, nearby, numbers, phrases, prose, server_logs, sessions, survey, traffic, visitors, web_archive
from quarry.streaming import access_log_stream
from tests.compare import assert_same_rows, data_dir

MODULES = [access_log, sessions, server_logs, airports, houses, survey, countries, makerspaces, prose, numbers, nearby, phrases, traffic, visitors, web_archive, access_log_stream]

# Queries whose result is defined as an ordered list.
ORDERED = {
    "avg_price_by_bedrooms", "avg_unit_price_by_location", "salary_histogram_truncated",
    "salary_histogram_nearest", "word_count_ranked", "word_count_alphabetical", "words_by_length",
    "top_urls", "server_top_hosts", "most_engaged_sessions", "first_log_lines",
}


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if hasattr(module, query) and callable(getattr(module, query)):
                    yield pytest.param(module, query, id=query)


PAIRS = list(_pairs())


def test_pairs_found():
    assert len(PAIRS) >= 65


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,query", PAIRS)
def test_matches_reference_sql(spark, scale, module, query):
    base = data_dir(scale)
    df = getattr(module, query)(spark, base)
    assert_same_rows(df, base, getattr(module, f"{query.upper()}_SQL"), ordered=query in ORDERED)
