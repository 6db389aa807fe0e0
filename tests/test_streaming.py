"""Streaming jobs fed file by file, stopped and restarted, must end with the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import access_log as A
from quarry.plans import sessions as S
from quarry.streaming import access_log_stream as St
from tests.compare import data_dir, normalized


def _split_into_files(spark, scratch_dir, parts=4, scale="sf0.001"):
    """Copies a small access log into several files in shuffled arrival order, so late lines
    arrive after later ones."""
    raw = spark.read.parquet(os.path.join(data_dir(scale), "access_log.parquet"))
    folder = os.path.join(scratch_dir, "incoming")
    chunks = raw.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(reversed(chunks)):
        chunk.write.parquet(os.path.join(folder, f"batch{i}"))
    return raw, folder


def _stream_source(spark, folder):
    return spark.readStream.schema(St.RAW_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_ingest_survives_restart(spark, scratch_dir):
    raw, folder = _split_into_files(spark, scratch_dir)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    St.ingest_stream(_stream_source(spark, folder), out, ck)
    St.ingest_stream(_stream_source(spark, folder), out, ck)  # restart: nothing new, nothing repeated
    got = St.ingested_rows(spark, out)
    want = A.parse_access_log(raw).select(*St.INGEST_COLUMNS)
    assert sorted(normalized(got.collect())) == sorted(normalized(want.collect()))
    assert St.quarantined_lines(spark, out).count() == A.bad_access_log_lines(raw).count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_minutes_and_sessions_match_batch(spark, scratch_dir, scale):
    raw, folder = _split_into_files(spark, scratch_dir, scale=scale)
    out, ck = os.path.join(scratch_dir, "m_out"), os.path.join(scratch_dir, "m_ck")
    St.hits_per_minute_stream(_stream_source(spark, folder), out, ck)
    St.hits_per_minute_stream(_stream_source(spark, folder), out, ck)
    hits = A.parse_access_log(raw).where(F.col("ts").isNotNull())
    want = hits.groupBy(F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("client_ip").alias("clients")
    )
    assert sorted(normalized(St.minute_figures(spark, out).collect())) == sorted(normalized(want.collect()))

    out, ck = os.path.join(scratch_dir, "s_out"), os.path.join(scratch_dir, "s_ck")
    St.session_buckets_stream(_stream_source(spark, folder), out, ck)
    got = St.session_totals(spark, out)
    want = S.session_durations_of(S.session_table_of(S.session_buckets_of(A.parse_access_log(raw))))
    assert sorted(normalized(got.collect())) == sorted(normalized(want.collect()))


def test_files_arriving_between_restarts(spark, scratch_dir):
    """Half of the files are there at the first run, the rest arrive before the second; the result
    equals the batch job over everything, with nothing lost or counted twice."""
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "access_log.parquet"))
    folder = os.path.join(scratch_dir, "arriving")
    chunks = raw.randomSplit([1.0] * 4, seed=3)
    out, ck = os.path.join(scratch_dir, "a_out"), os.path.join(scratch_dir, "a_ck")
    s_out, s_ck = os.path.join(scratch_dir, "a_s_out"), os.path.join(scratch_dir, "a_s_ck")
    for i, chunk in enumerate(chunks[2:]):
        chunk.write.parquet(os.path.join(folder, f"late{i}"))
    St.ingest_stream(_stream_source(spark, folder), out, ck)
    St.session_buckets_stream(_stream_source(spark, folder), s_out, s_ck)
    for i, chunk in enumerate(chunks[:2]):
        chunk.write.parquet(os.path.join(folder, f"early{i}"))
    St.ingest_stream(_stream_source(spark, folder), out, ck)
    St.session_buckets_stream(_stream_source(spark, folder), s_out, s_ck)
    want = A.parse_access_log(raw).select(*St.INGEST_COLUMNS)
    assert sorted(normalized(St.ingested_rows(spark, out).collect())) == sorted(normalized(want.collect()))
    want_sessions = S.session_durations_of(S.session_table_of(S.session_buckets_of(A.parse_access_log(raw))))
    assert sorted(normalized(St.session_totals(spark, s_out).collect())) == sorted(normalized(want_sessions.collect()))


def test_continuous_trigger_returns_a_running_query(spark, scratch_dir):
    raw, folder = _split_into_files(spark, scratch_dir, parts=2)
    out, ck = os.path.join(scratch_dir, "c_out"), os.path.join(scratch_dir, "c_ck")
    query = St.ingest_stream(_stream_source(spark, folder), out, ck, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert St.ingested_rows(spark, out).count() == A.parse_access_log(raw).count()


def _line(ts, client):
    # made-up log line
    return (
        f"{ts} shop {client}:1 10.0.0.1:80 0.1 0.2 0.3 200 200 0 1 "
        '"GET https://example.com:443/ HTTP/1.1" "Agent" - -'
    )


def test_late_lines_count_and_are_listed_apart(spark, scratch_dir):
    folder, out, ck = (os.path.join(scratch_dir, name) for name in ("late", "l_out", "l_ck"))
    batches = [
        [("2024/01/01/09.log", 1, _line("2024-01-01T09:00:00.000000Z", "192.0.2.1"))],
        [("2024/01/01/10.log", 1, _line("2024-01-01T09:00:00.000000Z", "192.0.2.3")), ("no hour", 1, _line("2024-01-01T09:00:59.000000Z", "192.0.2.3"))],
        [("2024/01/01/11.log", 1, _line("2024-01-01T09:00:30.000000Z", "192.0.2.1")), ("2024/01/01/11.log", 2, "")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, St.RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
        St.late_hits_stream(_stream_source(spark, folder), out, ck)
    assert [(r.hits, r.late_hits) for r in St.late_minute_figures(spark, out).collect()] == [(4, 1)]
    assert [(r.log_file, r.line_no, r.line) for r in St.late_hits(spark, out).collect()] == [batches[2][0]]


def test_interrupted_batch_counts_once(spark, scratch_dir, monkeypatch):
    """The first run dies after a batch is written and before its progress is recorded."""
    raw, folder = _split_into_files(spark, scratch_dir, parts=2)
    out, ck = os.path.join(scratch_dir, "i_out"), os.path.join(scratch_dir, "i_ck")

    def figures_then_stop(hits, figures, checkpoint, every):
        def append(batch, batch_id):
            for path, make in figures.items():
                make(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
            raise RuntimeError("stopped")

        return St._start(hits.writeStream.foreachBatch(append), checkpoint, every)

    with monkeypatch.context() as m:
        m.setattr(St, "_append_figures", figures_then_stop)
        with pytest.raises(Exception, match="stopped"):
            St.hits_per_minute_stream(_stream_source(spark, folder), out, ck)
    St.hits_per_minute_stream(_stream_source(spark, folder), out, ck)
    total = St.minute_figures(spark, out).agg(F.sum("hits")).first()[0]
    assert total == A.parse_access_log(raw).where("ts is not null").count()
