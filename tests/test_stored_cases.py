"""Small stored cases: index exports, routing, stream parsing, save modes, plans, late rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from runnel.functions import json as J
from runnel.operators import documents as docs
from runnel.plans import accounts, members, topics
from runnel.streaming import jobs

WRITE_SCHEMA = "write_id long, index_name string, doc_id string, body string"


def index_writes(spark, bodies, compact: bool = False):
    sep = (",", ":") if compact else (", ", ": ")
    rows = [(i, "spark", doc_id, json.dumps(body, separators=sep)) for i, (doc_id, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, WRITE_SCHEMA)


def mixed_index(spark, upserts: int = 3, extra=()):
    bodies = [(None, {"OTP": "Otopeni", "SFO": "San Fran"}), (None, {"one": 1, "two": 2})]
    for _ in range(upserts):
        bodies += [("1", {"id": 1, "one": 4, "two": 3}), ("2", {"id": 2, "OTP": "Otopeni4", "SFO": "San Fran4"})]
    bodies += [(None, {"departure": "OTP", "arrival": "SFO"}), (None, {"departure": "MUC", "arrival": "OTP"})] * 4
    return index_writes(spark, bodies + list(extra))


EXPECTED_CSV = sorted(
    ["Otopeni,San Fran,,,,,", ",,,,,1,2", ",,,,1,4,3", "Otopeni4,San Fran4,,,2,,"]
    + [",,SFO,OTP,,,"] * 4
    + [",,OTP,MUC,,,"] * 4
)


def test_media_documents_route_to_one_index_each(spark):
    rows = [
        (1, "media", None, '{"media_type": "shop", "id": 1, "one": 4, "two": 3}'),
        (2, "media", None, '{"media_type": "study", "title": "T", "year": "1994"}'),
        (3, "media", None, '{"media_type": "game", "OTP": "Otopeni"}'),
    ]
    df = docs.with_object(spark.createDataFrame(rows, WRITE_SCHEMA))
    routed = df.select(docs.route_template("spark-collection-{media_type}", J.string_field(F.col("doc"), "media_type")).alias("t"))
    got = sorted(r.t for r in routed.collect())
    assert got == ["spark-collection-game", "spark-collection-shop", "spark-collection-study"]


def test_stream_fields_of_differing_records(spark):
    values = ['{"reason": "business", "airport": "SFO"}', '{"participants": 5, "airport": "OTP"}']
    df = spark.createDataFrame([(bytearray(v.encode()),) for v in values], "value binary")
    got = [(r.airport, r.participants, r.reason) for r in topics.parse_trip_fields(df).collect()]
    assert got == [("SFO", None, "business"), ("OTP", 5, None)]


def test_relay_suffixes_topic_and_value(spark):
    df = spark.createDataFrame([("test_topic_2", bytearray(b"hello kafka message 1"))], "topic string, value binary")
    row = jobs.relay(df).first()
    assert (row.topic, bytes(row.value), row.key) == ("test_topic_2_of_spark", b"hello kafka message 1_of_spark", None)


def test_name_match_is_exact(spark, scratch):
    rows = [("o1", "users", '{"name": "ANN"}'), ("o2", "users", '{"name": "ann"}'), ("o3", "users", '{"name": null}')]
    df = spark.createDataFrame(rows, "oid string, collection string, body string")
    options = {"collection": "users", "field": "name", "value": "ANN", "target": scratch + "/out"}
    assert [r.oid for r in members.export_matching(spark, df, options).collect()] == ["o1"]


def test_filters_reach_the_scan_and_the_dimension_is_broadcast(spark, sf01):
    plan = accounts.join_dimension_stats(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(age,30)" in plan
    assert "BroadcastHashJoin" in plan
    scan = [line for line in plan.splitlines() if "staff.parquet" in line][0]
    assert "ReadSchema: struct<age:bigint,dept_id:bigint,gender:string,salary:double>" in scan


def test_row_behind_the_watermark_is_dropped(spark, scratch):
    t = dt.datetime
    schema = "timestamp timestamp, topic string"
    spark.createDataFrame([(t(2024, 1, 1, 12, 0), "a"), (t(2024, 1, 1, 14, 0), "a")], schema).write.parquet(scratch + "/in/1")
    out, ck = scratch + "/out", scratch + "/ck"

    def run() -> None:
        stream = spark.readStream.schema(schema).parquet(scratch + "/in/*")
        counts = jobs.sliding_counts(stream, "timestamp", "20 minutes", "10 minutes", ["topic"], "2 hours")
        jobs.run_available(counts, out, ck)

    run()
    # made up for the test: a row two hours behind the watermark, then a record that closes every window
    spark.createDataFrame([(t(2024, 1, 1, 10, 0), "a")], schema).write.parquet(scratch + "/in/2")
    spark.createDataFrame([(t(2024, 1, 3), "a")], schema).write.parquet(scratch + "/in/3")
    run()
    starts = sorted(r.window_start.hour * 60 + r.window_start.minute for r in spark.read.parquet(out).collect())
    assert all(s >= 11 * 60 for s in starts)
    assert len(starts) == 4
