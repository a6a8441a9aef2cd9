"""Tables stored for later reads: merged index runs, routed partitions, sorted rows."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from runnel.operators.documents import counted_writes, growing_index, split_valid_writes
from runnel.plans import index, topics


def test_many_batches_leave_few_runs(spark, scratch):
    runs = growing_index(spark, f"{scratch}/index", fan_in=3)
    rows = [(i, "trips", f"d{i % 4}", "{}" if i % 5 else "no object") for i in range(40)]
    writes = spark.createDataFrame(rows, "write_id long, index_name string, doc_id string, body string")
    valid, _ = split_valid_writes(writes)
    for batch in range(20):
        runs.apply(f"batch {batch}", lambda: counted_writes(valid.where(F.col("write_id") % 20 == batch)))
        runs.apply("batch 0", lambda: counted_writes(valid))  # was applied before
    good = [(i, d) for i, _, d, b in rows if b == "{}"]
    want = {d: (sum(e == d for _, e in good), max(i for i, e in good if e == d)) for _, d in good}
    assert {r._id: (r.version, r.write_id) for r in runs.read().collect()} == want
    assert len(runs.listed()[1]["runs"]) <= 2 * 3  # of 20 batches: two at most on each of three levels


def test_batch_that_breaks_off_changes_nothing(spark, scratch, monkeypatch):
    runs = growing_index(spark, f"{scratch}/index")
    writes = counted_writes(spark.createDataFrame([(1, "trips", "a", "{}")], "write_id long, index_name string, doc_id string, body string"))
    with monkeypatch.context() as broken:
        broken.setattr("runnel.operators.runs.write_text", lambda *_: (_ for _ in ()).throw(OSError("made up for the test")))
        with pytest.raises(OSError):
            runs.apply("a", lambda: writes)
    assert runs.read().count() == 0
    runs.apply("a", lambda: writes)
    assert [r.version for r in runs.read().collect()] == [1]


def test_hot_partition_is_written_by_many_tasks(spark, scratch):
    records = spark.range(5000).selectExpr(
        "CAST(IF(id % 10 = 0, id % 3, 4) AS int) AS target_partition", "timestamp_seconds(id % 700) AS timestamp", "'t' AS topic", "0 AS partition", "id AS offset"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would join such small ranges
    try:
        topics.write_routed(records, f"{scratch}/topic")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(glob.glob(f"{scratch}/topic/records/target_partition=4/*.parquet")) > 3
    one = topics.read_routed(spark, f"{scratch}/topic", 4).orderBy("target_offset").collect()
    assert [r.target_offset for r in one] == list(range(4500))
    assert [(r.timestamp, r.offset) for r in one] == sorted((r.timestamp, r.offset) for r in one)
