"""The three postcode rules on an invented dimension where AB1 is a prefix of AB12."""

from quarry.plans import makerspaces as M


def _tables(spark):
    # Postcodes and regions are made up for the test.
    spaces = spark.createDataFrame(
        [
            (1, "AB12 3CD"),
            (2, " AB1 2CD"),
            (3, "AB1"),
            (4, "ZZ9 9ZZ"),
            (5, ""),
            (6, None),
            (7, "ab1 2cd"),
            (8, "AB1  9XX"),
        ],
        "space_id bigint, postcode string",
    )
    areas = spark.createDataFrame(
        [(1, "AB1", "North"), (2, "AB12", "South"), (3, "CD1", None), (4, "AB1", "East")],
        "line_no bigint, postcode string, region string",
    )
    return spaces, areas


def test_last_row_wins_and_null_region_is_empty(spark):
    _, areas = _tables(spark)
    rows = {r.postcode: r.region for r in M.postcode_region_map_of(areas).collect()}
    assert rows == {"AB1": "East", "AB12": "South", "CD1": ""}


def test_exact_lookup(spark):
    spaces, areas = _tables(spark)
    rows = {r.space_id: r.region for r in M.exact_regions(spaces, M.postcode_region_map_of(areas)).collect()}
    assert rows == {1: "South", 2: "Unknown", 3: "East", 4: "Unknown", 7: "Unknown", 8: "East"}


def test_shortest_prefix_lookup(spark):
    spaces, areas = _tables(spark)
    rows = {r.space_id: r.region for r in M.prefix_regions(spaces, M.postcode_region_map_of(areas)).collect()}
    assert rows == {1: "East", 2: "East", 3: "East", 4: "Unknown", 5: "Unknown", 6: "Unknown", 7: "Unknown", 8: "East"}


def test_starts_with_join_counts_every_matching_row(spark):
    spaces, areas = _tables(spark)
    rows = {r.region: r.makerspaces for r in M.makerspaces_by_region_startswith_of(spaces, areas).collect()}
    # AB12 3CD -> South; AB1  9XX matches both AB1 rows (North, East); everything else is unmatched
    assert rows == {"South": 1, "North": 1, "East": 1, None: 6}


def test_starts_with_join_handles_keys_holding_spaces(spark):
    spaces = spark.createDataFrame([(1, "AB 12 3CD"), (2, "AB 1")], "space_id bigint, postcode string")
    areas = spark.createDataFrame([(1, "AB 12", "Spaced"), (2, "AB", "Short")], "line_no bigint, postcode string, region string")
    rows = {r.region: r.makerspaces for r in M.makerspaces_by_region_startswith_of(spaces, areas).collect()}
    assert rows == {"Spaced": 1, "Short": 2}


def test_disagreements(spark):
    spaces, areas = _tables(spark)
    rows = {r.space_id: (r.region_exact, r.region_prefix) for r in M.makerspace_region_disagreements_of(spaces, areas).collect()}
    assert rows == {1: ("South", "East"), 2: ("Unknown", "East")}
