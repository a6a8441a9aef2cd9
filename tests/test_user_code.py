"""User code entry points."""

from __future__ import annotations

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from runnel.operators import user_code
from runnel.plans import user_jobs


@pytest.mark.parametrize("name", ["udf_scalar", "udf_partition", "udtf_flat_map", "udaf_fold", "foreach_partition"])
def test_matches_sql(spark, sf01, odd, name):
    sql = getattr(user_jobs, name.upper() + "_SQL")
    for d in (sf01, odd):
        assert_same(getattr(user_jobs, name)(spark, d), d, sql)


def test_fold_overall_and_empty(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "v long").repartition(2)
    assert user_code.fold_by_key(df, None, "v", 0, max, max, "bigint").first()[0] == 7
    assert user_code.fold_by_key(df, None, "v", 0, lambda a, b: a + b, lambda a, b: a + b, "bigint").first()[0] == 28
    assert user_code.fold_by_key(df.limit(0), None, "v", 0, max, max, "bigint").first()[0] == 0


def test_fold_per_key_independent_of_partitions(spark):
    rows = [("cat", 2), ("cat", 3), ("mouse", 2), (None, 5), ("dog", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    for n in (1, 3, 5):
        got = {r.k: r.result for r in user_code.fold_by_key(df.repartition(n), "k", "v", 0, lambda a, b: a + b, lambda a, b: a + b, "bigint").collect()}
        assert got == {"cat": 5, "mouse": 2, None: 5, "dog": 0}


def test_partition_code_sees_the_whole_partition(spark):
    def running(rows):
        seen = 0
        for batch in rows:
            yield batch.assign(id=range(seen, seen + len(batch)))
            seen += len(batch)

    counted = user_code.per_partition(spark.range(25_000).coalesce(1), running, "id long")
    assert counted.agg(F.max("id")).first()[0] == 24_999


def test_large_integers_stay_exact_beside_nulls(spark):
    big = 2**60
    df = spark.createDataFrame([(big, big + 1), (big + 1, 5), (None, 7), (big, None)], "k long, v long")
    out = user_code.fold_by_key(df, "k", "v", 0, lambda a, x: a + x, lambda a, b: a + b, "long")
    assert {r.k: r.result for r in out.collect()} == {big: big + 1, big + 1: 5, None: 7}
