"""Folds, sums, joins, ranges, snapshots and format round trips over the account tables."""

from __future__ import annotations

import uuid

import pytest
from oracle import assert_same, duckdb_rows
from pyspark.sql import functions as F

from runnel.operators import relational as rel
from runnel.plans import accounts


@pytest.mark.parametrize(
    "name",
    ["fold_max", "fold_sum", "tree_aggregate", "sum_by_key", "join_inner", "join_dimension_stats", "limit_rows", "preview_rows"],
)
def test_matches_sql(spark, sf01, odd, name):
    sql = getattr(accounts, name.upper() + "_SQL")
    for d in (sf01, odd):
        assert_same(getattr(accounts, name)(spark, d), d, sql)


def test_fold_seed_takes_part(spark):
    df = spark.createDataFrame([(-3.0,), (-1.0,), (None,)], "v double")
    assert rel.fold_max(df, "v").first()[0] == 0.0
    assert rel.fold_max(df.limit(0), "v").first()[0] == 0.0
    ints = spark.createDataFrame([(i,) for i in range(1, 8)], "v int").repartition(2)
    assert rel.fold_max(ints, "v").first()[0] == 7
    assert rel.fold_sum(ints, "v").first()[0] == 28


def test_tree_sum_independent_of_layout(spark):
    pairs = spark.createDataFrame([("cat", 2), ("cat", 3), ("mouse", 2)], "k string, v int")
    for fanout in (1, 2, 7):
        assert rel.tree_sum(pairs.repartition(3), "k", "v", fanout=fanout).first()[0] == 7.0


def test_sort_by_order_law(spark, sf01):
    rows = accounts.sort_by(spark, sf01).collect()
    assert len(rows) == spark.read.parquet(f"{sf01}/db_accounts.parquet").count()
    assert {r.range_id for r in rows} <= {0, 1, 2}
    key = [(r.range_id, r.balance is None, -(r.balance or 0.0), r.id) for r in rows]
    assert key == sorted(key)
    by_range: dict[int, list] = {}
    for r in rows:
        by_range.setdefault(r.range_id, []).append(r.balance)
    ids = sorted(by_range)
    for a, b in zip(ids, ids[1:]):
        lo = [x for x in by_range[a] if x is not None]
        hi = [x for x in by_range[b] if x is not None]
        if lo and hi:
            assert min(lo) > max(hi)
        assert None not in by_range[a] or not hi


def test_snapshot_restore_reads_saved_rows(spark, sf01):
    first = accounts.snapshot_restore(spark, sf01)
    assert_same(first, sf01, accounts.SNAPSHOT_RESTORE_SQL)
    plan = accounts.snapshot_restore(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert "staff.parquet" not in plan
    assert_same(accounts.snapshot_restore(spark, sf01), sf01, accounts.SNAPSHOT_RESTORE_SQL)


def test_drop_key_keeps_nulls_and_duplicates(spark):
    df = spark.createDataFrame([(1, 1), (3, 3), (None, 4), (5, 5), (5, 5), (6, 6)], "key int, value int")
    got = sorted((r.key or -1, r.value) for r in rel.drop_key(df, "key", 1).collect())
    assert got == [(-1, 4), (3, 3), (5, 5), (5, 5), (6, 6)]


def test_appends_accumulate(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(accounts.write_orc_append(spark, d), d, accounts.WRITE_ORC_APPEND_SQL)
        assert_same(accounts.write_csv_append(spark, d), d, accounts.WRITE_CSV_APPEND_SQL)
        assert_same(accounts.write_by_format(spark, d), d, accounts.WRITE_BY_FORMAT_SQL)


@pytest.mark.parametrize("fmt", ["orc", "Parquet", "JSON", "csv", "TXT"])
def test_write_by_format_round_trips(spark, odd, fmt):
    assert_same(accounts.write_by_format(spark, odd, fmt), odd, accounts.WRITE_BY_FORMAT_SQL)


def test_jdbc_ranged_import_reads_every_row_once(spark, scratch):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [(i, f"n{i}" if i % 3 else None, None if i % 2 else "x" * 40000) for i in range(1, 41)]
    spark.createDataFrame(rows, "id long, name string, note string").write.jdbc(url, "ACCTS", properties=props)
    for readers in (1, 4, 7):
        out = f"{scratch}/r{readers}"
        got = accounts.import_jdbc_files(spark, url, "ACCTS", out, readers=readers, properties=props)
        assert sorted(tuple(r) for r in got.collect()) == sorted(rows)


def test_intersect_ignores_nulls(spark):
    a = spark.createDataFrame([("x",), ("y",), (None,), ("x",)], "name string")
    b = spark.createDataFrame([("x",), (None,), ("z",)], "name string")
    assert [tuple(r) for r in rel.intersect_values(a, b).collect()] == [("x",)]


def test_odd_sum_by_key_has_null_group(spark, odd):
    names, rows = duckdb_rows(odd, accounts.SUM_BY_KEY_SQL)
    assert any(r[0] is None for r in rows)
    got = accounts.sum_by_key(spark, odd).where(F.col("dept_id").isNull()).count()
    assert got == 1


def test_sql_to_files(spark, sf01, odd, scratch):
    from runnel.plans import sql_jobs

    for d in (sf01, odd):
        assert_same(sql_jobs.sql_to_files(spark, d), d, sql_jobs.SQL_TO_FILES_SQL)
    with pytest.raises(ValueError):
        sql_jobs.run_sql_to_files(spark, {}, "SELECT 1", scratch + "/x", "XLS")
