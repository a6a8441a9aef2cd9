"""Batch jobs over landed broker records."""

from __future__ import annotations

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from runnel.functions.keys import route_partition
from runnel.plans import topics


@pytest.mark.parametrize(
    "name", ["dataset_profile", "group_collect", "route_by_prefix", "hot_key_report", "publish_topics", "parse_json_fields"]
)
def test_matches_sql(spark, sf01, odd, name):
    sql = getattr(topics, name.upper() + "_SQL")
    for d in (sf01, odd):
        assert_same(getattr(topics, name)(spark, d), d, sql)


def test_routing_fixture(spark):
    keys = ["10000", "11111", "100001", "13800000000", "15900000000", "18600000000", "12", None, "abéx"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    target, reason = route_partition(F.col("key"), 5, ["10000", "11111"])
    got = [tuple(r) for r in df.select(target, reason).collect()]
    assert [g[0] for g in got[:7]] == [4, 4, 1, 2, 1, 3, None]
    assert got[6][1] and got[7][1] == "null key"
    expect = (961 * ord("a") + 31 * ord("b") + ord("é")) % 4
    assert got[8] == (expect, None)
    with pytest.raises(ValueError):
        route_partition(F.col("key"), 1, [])


def test_group_collect_lengths_sum_to_rows(spark, sf01):
    out = topics.group_collect(spark, sf01)
    total = out.agg(F.sum(F.size("offsets"))).first()[0]
    assert total == spark.read.parquet(f"{sf01}/topic_records.parquet").count()


def test_quantiles_within_rank_error(spark, sf01):
    got = {r.quantile: r.value_bytes for r in topics.approx_value_length_quantiles(spark, sf01).collect()}
    sizes = sorted(
        len(r.value) for r in spark.read.parquet(f"{sf01}/topic_records.parquet").select("value").collect() if r.value is not None
    )
    n = len(sizes)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert v in set(sizes)
        lo = sum(1 for s in sizes if s < v)
        hi = sum(1 for s in sizes if s <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_profile_of_orc_files(spark, sf001, scratch):
    from runnel.sources.profile import profile_files

    df = spark.read.parquet(f"{sf001}/db_accounts.parquet")
    df.write.orc(scratch + "/orc")
    df.write.mode("append").orc(scratch + "/orc")
    rows = profile_files(spark, scratch + "/orc", "orc", scratch + "/files").collect()
    assert [(r.position, r.field) for r in rows] == list(enumerate(df.columns))
    assert {r.rows for r in rows} == {2 * df.count()}
    assert spark.read.parquet(scratch + "/files").agg(F.sum("rows")).first()[0] == 2 * df.count()
