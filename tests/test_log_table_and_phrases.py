"""The streamed log table with its merges, and phrase search. All rows are made up."""

import pytest

from quarry.plans import phrases
from quarry.streaming import log_table
from tests.test_changed_and_odd_inputs import LINE, LOG


def add_files(spark, source, files):
    rows = [(f"f{f}", i, LINE.format(n=i)) for f in files for i in range(10)]
    spark.createDataFrame(rows, LOG).repartitionByRange(len(files), "log_file").write.mode("append").parquet(source)


def test_merges_change_no_row_whatever_fails(spark, scratch_dir, monkeypatch):
    source, table = f"{scratch_dir}/source", f"{scratch_dir}/table"
    places = lambda: sorted((r.log_file, r.line_no) for r in log_table.read_log_table(spark, table).collect())
    rows = lambda files: sorted((f"f{f}", i) for f in files for i in range(10))
    assert places() == []
    add_files(spark, source, range(3))
    log_table.append_log_batches(spark, source, table, 1)
    assert places() == rows(range(3)) and len(log_table.listed_folders(spark, table)) == 3
    old = log_table.read_log_table(spark, table)

    put = log_table._put_in_force
    monkeypatch.setattr(log_table, "_put_in_force", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
    with pytest.raises(RuntimeError, match="lost"):
        log_table.merge_log_batches(spark, table)
    add_files(spark, source, range(3, 5))
    with pytest.raises(Exception, match="lost"):
        log_table.append_log_batches(spark, source, table, 1)
    assert places() == rows(range(3))
    monkeypatch.setattr(log_table, "_put_in_force", put)

    days = log_table.stream_log_compaction(spark, source, table).collect()
    assert [r.hits for r in days] == [50] and places() == rows(range(5))
    assert len(log_table.listed_folders(spark, table)) == 1 and old.count() == 30
    assert log_table.stream_log_compaction(spark, source, table).collect() == days
    add_files(spark, source, range(5, 8))
    assert log_table.stream_log_compaction(spark, source, table).first().hits == 80 and len(log_table.listed_folders(spark, table)) == 2


def test_phrases_go_on_through_lines_but_not_documents(spark):
    lines = [(1, 1, "One fish, TWO"), (1, 2, ""), (1, 1500, "fish. Two fish two fish"), (2, 1, "two"), (3, 1, "fish"), (3, 2, "two-fish")]
    positions = phrases.word_positions_of(spark.createDataFrame(lines, "doc_id bigint, line_no int, line string"))
    found = phrases.find_phrases(positions, ["two fish", "Two fish", "fish two fish two", "?", "one", "fish fish"]).collect()
    assert {(r.phrase, r.doc_id): (r.occurrences, r.first_line) for r in found} == {
        ("two fish", 1): (3, 1), ("two fish", 3): (1, 2), ("Two fish", 1): (3, 1), ("Two fish", 3): (1, 2), ("fish two fish two", 1): (2, 1), ("one", 1): (1, 1),
    }
