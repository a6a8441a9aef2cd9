"""Streaming jobs: stream results equal batch results, restarts lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from runnel.fs import read_batches
from runnel.operators.relational import save_or_restore_snapshot
from runnel.plans import streams
from runnel.streaming import jobs


@pytest.mark.parametrize(
    "name",
    ["topic_relay", "stream_dedup_redelivered", "stream_late_records", "stream_json_index", "stream_custom_source", "stream_replay", "save_topic_documents"],
)
def test_matches_sql(spark, sf01, odd, name):
    sql = getattr(streams, name.upper() + "_SQL")
    for d in (sf01, odd):
        assert_same(getattr(streams, name)(spark, d), d, sql)


def test_batch_apply_tags_every_row(spark, sf01):
    out = streams.stream_batch_apply(spark, sf01)
    n = spark.read.parquet(f"{sf01}/topic_records.parquet").count()
    assert out.count() == n
    assert out.where(F.col("batch_time").isNull()).count() == 0


def test_progress_reports_batches(spark, sf001):
    rows = streams.stream_progress(spark, sf001).collect()
    assert sum(r.input_rows for r in rows) == spark.read.parquet(f"{sf001}/topic_records.parquet").count()
    assert sum(r.observed_rows for r in rows) == sum(r.input_rows for r in rows)


def windows_input(spark, scratch, rows):
    spark.createDataFrame(rows, "ts timestamp, topic string").write.mode("append").parquet(f"{scratch}/in")


def test_relay_restart_from_checkpoint(spark, sf01, scratch):
    log = spark.read.parquet(f"{sf01}/topic_records.parquet")
    log.where(F.col("offset") < 4000100).write.parquet(f"{scratch}/in/a")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    schema = log.schema
    jobs.run_available(jobs.relay(spark.readStream.schema(schema).parquet(f"{scratch}/in/*")), out, ck)
    log.where(F.col("offset") >= 4000100).write.parquet(f"{scratch}/in/b")
    jobs.run_available(jobs.relay(spark.readStream.schema(schema).parquet(f"{scratch}/in/*")), out, ck)
    assert spark.read.parquet(out).count() == log.count()


def test_drain_finishes_received_records(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/topic_records.parquet")
    log.write.parquet(f"{scratch}/in/a")
    stream = spark.readStream.schema(log.schema).parquet(f"{scratch}/in/*")
    query = jobs.start_every(jobs.relay(stream), f"{scratch}/out", f"{scratch}/ck", "200 milliseconds")
    log.write.parquet(f"{scratch}/in/b")
    jobs.drain(query, lambda: jobs.run_available(jobs.relay(stream), f"{scratch}/out", f"{scratch}/ck"))
    assert not query.isActive
    assert spark.read.parquet(f"{scratch}/out").count() == 2 * log.count()


def test_batch_times_are_shared_and_never_go_back(spark, sf01, scratch):
    log = spark.read.parquet(f"{sf01}/topic_records.parquet")
    for i, (lo, hi) in enumerate([(0, 4000100), (4000100, 4000300), (4000300, 10**9)]):
        log.where((F.col("offset") >= lo) & (F.col("offset") < hi)).write.parquet(f"{scratch}/in/{i}")
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    writer = jobs.idempotent_batch_writer(f"{scratch}/out")
    jobs.run_available(stream, None, f"{scratch}/ck", foreach_batch=lambda b, i: writer(jobs.tag_batch_time(b), i))
    out = read_batches(spark, f"{scratch}/out")
    assert out.count() == log.count()
    per_batch = out.groupBy("batch_id").agg(F.countDistinct("batch_time").alias("n"), F.min("batch_time").alias("t"))
    rows = sorted(per_batch.collect(), key=lambda r: r.batch_id)
    assert len(rows) >= 2 and all(r.n == 1 for r in rows)
    assert [r.t for r in rows] == sorted(r.t for r in rows)


def test_a_batch_that_broke_off_is_written_anew(spark, scratch):
    rows = spark.range(10)
    rows.write.parquet(f"{scratch}/out/batch_id=0/attempt=0")
    os.remove(f"{scratch}/out/batch_id=0/attempt=0/_SUCCESS")  # as a killed writer leaves it
    write = jobs.idempotent_batch_writer(f"{scratch}/out")
    write(rows, 0)
    write(rows, 0)
    assert sorted(r.id for r in read_batches(spark, f"{scratch}/out").collect()) == list(range(10))


def test_a_broken_off_snapshot_does_not_block_later_runs(spark, scratch):
    os.makedirs(f"{scratch}/snapshot/attempt=0/_temporary")
    for _ in range(2):
        assert save_or_restore_snapshot(spark, lambda: spark.range(3), f"{scratch}/snapshot").count() == 3


def test_progress_keeps_every_batch(spark, scratch):
    for i in range(5):
        spark.range(i + 1).write.parquet(f"{scratch}/in/{i}")
    recent = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(recent, "2")
    progress = jobs.BatchProgress()
    spark.streams.addListener(progress)
    try:
        stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
        query = jobs.run_available(stream, f"{scratch}/out", f"{scratch}/ck")
        batches = jobs.progress_table(spark, progress.of(query)).collect()
    finally:
        spark.streams.removeListener(progress)
        spark.conf.unset(recent)
    assert len(batches) >= 5 and sum(b.input_rows for b in batches) == 15
    assert [b.batch_id for b in batches] == list(range(len(batches)))


def test_replay_takes_one_day_a_batch_and_copes_with_no_rows(spark, scratch):
    rows = spark.sql("SELECT id, timestamp'2024-03-01 12:00:00' + make_interval(0, 0, 0, CAST(3 * (id % 4) AS INT)) AS at FROM range(40)")
    got = streams.replay_by_day(spark, rows, "at", scratch + "/some").collect()
    assert sorted((r.id, r.batch_id) for r in got) == [(i, i % 4) for i in range(40)]
    assert streams.replay_by_day(spark, rows.limit(0), "at", scratch + "/none").count() == 0


def test_alerts_meet_trips_across_spans_of_time(spark, scratch):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    at = lambda minutes: dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minutes)
    alert = lambda n, m: (None, b'{"level": "crit", "airport": "AAA"}', "alerts", 0, n, at(m))
    trip = lambda n, m: (None, b'{"departure": "AAA"}', "trips", 0, n, at(m))
    rows = [alert(1, 0), alert(2, 29), alert(3, 300), trip(1, 0), trip(2, 30), trip(3, 59), trip(4, 60), trip(5, 299), (None, b"end", "both", 0, 0, at(9999))]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in")
    topic = lambda name: spark.readStream.schema(schema).parquet(f"{scratch}/in").where(f"topic IN ('{name}', 'both')")
    paired = jobs.departures_after_alerts(topic("alerts"), topic("trips"))
    assert "trip_span" in paired._jdf.queryExecution().analyzed().toString()  # else each alert is held against all trips of its airport
    jobs.run_available(paired, f"{scratch}/out", f"{scratch}/ck")
    found = spark.read.parquet(f"{scratch}/out").select("alert_offset", "trip_offset").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1), (1, 2), (2, 2), (2, 3), (3, None)]
