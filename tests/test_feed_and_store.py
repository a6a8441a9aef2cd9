"""The record feed while records arrive, and the document store when tasks fail."""

from __future__ import annotations

import os
import time

import pandas as pd
import pyarrow as pa
import pytest

from runnel.streaming import jobs
from runnel.streaming.documents import DocumentFolder, save_documents
from runnel.streaming.feed import feed_appender, feed_stream

RECORDS = "topic string, partition int, offset long, value binary, timestamp timestamp"


def records(spark, first: int, last: int):
    """Made-up records of two partitions, every tenth of them delivered twice."""
    rows = spark.range(first, last).selectExpr(
        "'t' AS topic", "CAST(id % 2 AS int) AS partition", "id AS offset", "CAST(CAST(id AS string) AS binary) AS value", "timestamp_seconds(id) AS timestamp"
    )
    return rows.unionByName(rows.where("offset % 10 = 0"))


def offsets(spark, path: str) -> list[int]:
    return sorted(r.offset for r in spark.read.schema(RECORDS).parquet(path).collect())


def test_feed_restarts_where_it_ended(spark, scratch):
    append = feed_appender(f"{scratch}/a feed", offsets_per_task=100)
    for number, last in enumerate((1000, 1100)):
        append(records(spark, last - 1000 if number == 0 else 900, last), number)
        append(records(spark, 0, last), number)  # a repeated batch changes nothing
        query = jobs.run_available(feed_stream(spark, f"{scratch}/a feed"), f"{scratch}/out", f"{scratch}/ck")
        assert offsets(spark, f"{scratch}/out") == list(range(last))
    assert query.lastProgress["numInputRows"] == 100


def test_tasks_that_end_after_their_batch_failed_leave_no_files(spark, scratch, monkeypatch):
    rows = pa.RecordBatch.from_pylist([{"collection": "c", "_id": "1", "body": "{}"}])
    writers = []

    def breaks_off(documents, sink_path, checkpoint, fmt, options):
        writers.append(DocumentFolder(options).streamWriter(documents.schema, False))
        writers[0].write(iter([rows]))  # ends, but the batch has failed before it could say so
        writers[0].abort([None], 0)
        raise OSError("made up for the test")

    monkeypatch.setattr("runnel.streaming.documents.run_available", breaks_off)
    with pytest.raises(OSError, match="made up"):
        save_documents(spark.createDataFrame([], "collection string, _id string, body string"), f"{scratch}/ck", f"{scratch}/a store")
    with pytest.raises(FileNotFoundError):
        writers[0].write(iter([rows]))  # a task still running by then
    assert not [name for _, _, files in os.walk(scratch) for name in files]
