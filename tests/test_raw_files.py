"""Jobs that start from raw files. All file contents are made up for the tests."""

import os

from quarry.plans import csv_files, houses, log_folder, server_logs
from quarry.sources.files import read_log_files


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def _hit(time, sent):
    return (
        f"2024-01-01T{time}.000000Z shop 192.0.2.1:40000 10.0.0.1:80 0.1 0.2 0.3 200 200 0 {sent} "
        '"GET https://example.com:443/a HTTP/1.1" "Agent/1.0 (test)" - -\n'
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lines_of_a_split_file_are_numbered_through(spark, scratch_dir):
    _write(scratch_dir, "a/big one.log", "".join(f"line {n}\n" for n in range(1, 5001)))
    _write(scratch_dir, "b.log", "line 1\nline 2")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_log_files(spark, scratch_dir)
        assert lines.count() == 5002
        assert lines.where("line != concat('line ', line_no)").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_text_is_read_once_to_number_its_lines(spark, scratch_dir):
    _write(scratch_dir, "a b/1.log", "x\n\nx\r\n")
    _write(scratch_dir, "2.log", "\n")
    lines = read_log_files(spark, scratch_dir)
    assert [(r[0].rpartition("/")[2], *r[1:]) for r in _rows(lines)] == [("2.log", 1, ""), ("1.log", 1, "x"), ("1.log", 2, ""), ("1.log", 3, "x")]
    final_plan = lines._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan text") == 1


def test_log_folder_follows_its_files(spark, scratch_dir):
    folder, table = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "table")
    os.makedirs(folder)
    report = lambda: [r[:5] + r[7:] for r in _rows(log_folder.log_file_report_of(log_folder.sync_log_folder(spark, folder, table)))]
    loads = lambda: len(os.listdir(os.path.join(table, "loads")))
    assert report() == []

    _write(folder, "n1/00.log", _hit("00:00:01", 5) + "\nbroken\n" + _hit("00:00:02", 7))
    _write(folder, "n1/01.log", _hit("01:00:00", 1))
    first = ("n1/00.log", 4, 2, 2, 2, 12)
    assert report() == [first, ("n1/01.log", 1, 1, 0, None, 1)]
    assert report() == [first, ("n1/01.log", 1, 1, 0, None, 1)] and loads() == 1

    _write(folder, "n1/01.log", _hit("01:00:00", 1) * 2)  # grown
    _write(folder, "n2/00.log", "\n")  # added
    assert report() == [first, ("n1/01.log", 2, 2, 0, None, 2), ("n2/00.log", 1, 0, 1, 1, None)]
    assert loads() == 2

    os.remove(os.path.join(folder, "n1/00.log"))
    assert [r[0] for r in report()] == ["n1/01.log", "n2/00.log"]
    lines = log_folder.sync_log_folder(spark, folder, table)
    assert lines.count() == 3 and "line_no" in lines.columns


def test_page_changes_between_two_days_of_files(spark, scratch_dir):
    hit = lambda host, url: f"{host}\t-\t1\tGET\t{url}\t200\t-\n"
    header = server_logs.SERVER_LOG_HEADER + "\n"
    _write(scratch_dir, "2026-07-01/x.tsv", header + hit("h1", "/a") * 2 + hit("h2", "/a") + "cut\toff\n")
    _write(scratch_dir, "2026-08-01/x.tsv", header + hit("h1", "/a") + header + hit("h1", "/B?q"))
    assert _rows(server_logs.server_page_changes(spark, scratch_dir)) == [("/B?q", 0, 1, 0, 1, 1), ("/a", 3, 1, 2, 1, -2)]
    _, bad = server_logs.load_server_logs(spark, scratch_dir)
    assert [(str(r.log_day), r.log_file, r.line_no, r.line) for r in bad.collect()] == [("2026-07-01", "x.tsv", 5, "cut\toff")]


def test_csv_profile_sets_malformed_records_apart(spark, scratch_dir):
    head = "mls,location,price,bedrooms,bathrooms,size,price_sq_ft,status\n"
    good = '1,"Upper, ""Old""\nTown",100.5,2,,50,2.01,"Regular"\n2,"Upper",,2,1,50,,""\n'
    short, letter, long = '3,"X",1,1,1,1,1\n', 'x4,"X",1,1,1,1,1,"R"\n', '5,"X",1,1,1,1,1,"R",9\n'
    _write(scratch_dir, "h.csv", head + good + short + letter + long)
    records = csv_files.load_csv(spark, "houses", os.path.join(scratch_dir, "h.csv"))
    profile = {r[0]: tuple(r)[1:] for r in csv_files.column_profile_of(records).collect()}
    assert profile["location"] == (2, 3, 0, 2, 22, None)
    assert profile["price"] == (2, 3, 1, 1, None, 100.5)
    assert profile["bedrooms"] == (2, 3, 0, 1, None, 4.0)
    assert profile["status"] == (2, 3, 1, 1, 7, None)
    apart = csv_files.malformed_records({"houses": records})
    assert _rows(apart) == sorted(("houses", text.rstrip("\n")) for text in (short, letter, long))


def test_csv_profile_of_an_empty_file_names_every_column(spark, scratch_dir):
    _write(scratch_dir, "a.csv", "")
    profile = csv_files.column_profile_of(csv_files.load_csv(spark, "airports", os.path.join(scratch_dir, "a.csv")))
    rows = {r[0]: tuple(r)[1:] for r in profile.collect()}
    assert len(rows) == 12 and rows["name"] == (0, 0, 0, 0, 0, None) and rows["altitude"] == (0, 0, 0, 0, None, None)


def test_a_homes_own_price_takes_no_part_in_its_estimate(spark):
    schema = "mls bigint, location string, price double, bedrooms int, bathrooms int, size int, price_sq_ft double, status string"

    def estimates(price):
        rows = [(n, f"town {n % 3}", 1000.0 * (n + 40), n % 4, 1, 50 + n if n % 7 else None, None, "Regular") for n in range(40)]
        rows += [(99, "town 1", price, 2, None, 70, None, "Regular"), (100, "elsewhere", None, None, None, None, None, "Other")]
        return {r.mls: r.estimated_price for r in houses.house_price_estimates_of(spark.createDataFrame(rows, schema)).collect()}

    cheap, dear, none = estimates(1.0), estimates(9e9), estimates(None)
    assert cheap[99] == dear[99] == none[99]
    assert cheap[4] < dear[4] and all(v > 0 for v in cheap.values()) and len(cheap) == 42
