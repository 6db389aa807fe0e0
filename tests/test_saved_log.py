"""The saved parsed log: counts taken while saving, odd file names, and inputs that are replaced. All lines are made up."""

import os

from quarry.plans import access_log, log_folder, visitors
from quarry.sources.files import input_stamp, read_log_files
from quarry.streaming import access_log_stream
from tests.test_changed_and_odd_inputs import LINE, LOG

UNTIMED = LINE.replace("T00:10", "T33:10")


def write_log(spark, folder, lines):
    spark.createDataFrame([("a/2026/03/02/00.log", i, line) for i, line in enumerate(lines)], LOG).coalesce(1).write.mode("overwrite").parquet(folder)


def test_counts_taken_while_saving(spark, scratch_dir):
    audit = lambda: tuple(access_log.access_log_save_audit(spark, scratch_dir).first())
    path = f"{scratch_dir}/access_log.parquet"
    write_log(spark, path, [])
    assert audit() == (0, 0, 0, 0, 0, 0)
    good = [LINE.format(n=i % 7) for i in range(40)]
    write_log(spark, path, [*good, UNTIMED.format(n=1), UNTIMED.format(n=2), "cut sho", "", good[0]])
    assert audit() == audit() == (45, 43, 2, 2, 43, 2)


def test_log_files_of_any_name_are_read(spark, scratch_dir):
    names = ["with space/02.log", "per%cent/03.log", "a+b%20c.log", "ü/ö.log", "plain.log"]
    for name in names:
        os.makedirs(os.path.dirname(f"{scratch_dir}/logs/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/logs/{name}", "w") as file:
            file.write(LINE.format(n=1) + "\n")
    report = log_folder.access_log_files_load(spark, f"{scratch_dir}/logs").collect()
    assert {r.log_file: r.lines for r in report} == dict.fromkeys(names, 1)
    assert {r.log_file.partition("/logs/")[2] for r in read_log_files(spark, f"{scratch_dir}/logs").collect()} == set(names)


def test_stamp_follows_files_in_subfolders(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/t/k=1")
    stamps = [input_stamp(spark, f"{scratch_dir}/t")]
    for name, text in (("k=1/a; b.txt", "1"), ("k=1/a; b.txt", "22"), ("c.txt", "1")):
        with open(f"{scratch_dir}/t/{name}", "w") as file:
            file.write(text)
        stamps.append(input_stamp(spark, f"{scratch_dir}/t"))
    assert len(set(stamps)) == 4 and input_stamp(spark, f"{scratch_dir}/t") == stamps[-1]


def test_stream_begins_anew_when_its_file_is_replaced(spark, scratch_dir):
    for n in (3, 5):
        write_log(spark, f"{scratch_dir}/parts{n}", [LINE.format(n=i) for i in range(n)])
        part = next(f for f in os.listdir(f"{scratch_dir}/parts{n}") if f.endswith(".parquet"))
        os.replace(f"{scratch_dir}/parts{n}/{part}", f"{scratch_dir}/access_log.parquet")
        assert access_log_stream.stream_access_log_ingest(spark, scratch_dir).count() == n


def test_repeated_lines_are_one_request_known_by_digest(spark, scratch_dir):
    lines = [LINE.format(n=1), LINE.format(n=1), LINE.format(n=1).replace(" 70 ", " 71 "), LINE.format(n=2)]
    write_log(spark, f"{scratch_dir}/access_log.parquet", lines)
    found = visitors.unique_requests_of(access_log.saved_access_log(spark, scratch_dir)).collect()
    assert sorted((r.client_ip, r.line_no) for r in found) == [("10.0.0.1", 0), ("10.0.0.1", 2), ("10.0.0.2", 3)]
    assert {r.client_ip: r.hits for r in visitors.client_peak_rate(spark, scratch_dir).collect()} == {"10.0.0.1": 2, "10.0.0.2": 1}


def test_bad_lines_are_kept_as_they_are(spark, scratch_dir):
    bad = ["", "  ", "cut sho", "cut sho", None, LINE.format(n=1) + " "]
    write_log(spark, f"{scratch_dir}/access_log.parquet", [LINE.format(n=1), UNTIMED.format(n=2), *bad])
    found = access_log.access_log_bad_lines(spark, scratch_dir).collect()
    assert sorted((r.line_no, r.line) for r in found) == list(enumerate(bad, start=2))
