"""Folds, keyed sums, joins, ordered ranges and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.fs import read_committed, write_once


def fold_max(df: DataFrame, col: str, zero: float = 0.0, alias: str = "max_value") -> DataFrame:
    """Largest of ``zero`` and all non-null values of ``col``; one row."""
    return df.agg(F.greatest(F.max(col), F.lit(zero)).alias(alias))


def fold_sum(df: DataFrame, col: str, zero=0, alias: str = "total") -> DataFrame:
    """``zero`` plus the sum of all non-null values of ``col``; one row."""
    return df.agg((F.coalesce(F.sum(col), F.lit(0)) + F.lit(zero)).alias(alias))


def tree_sum(df: DataFrame, key: str, value: str, zero=0.0, fanout: int = 64, alias: str = "total") -> DataFrame:
    """Sum of ``value`` merged in two levels, seeded with ``zero``.

    Level one folds rows into ``fanout`` buckets chosen by a hash of ``key`` (each task
    pre-aggregates before the shuffle); level two merges the bucket totals. The result
    does not depend on the partitioning or on the fan-out.
    """
    if fanout < 1:
        raise ValueError("fanout must be at least 1")
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(fanout)).alias("bucket")
    partial = df.groupBy(bucket).agg(F.sum(value).alias("partial"))
    return partial.agg((F.coalesce(F.sum("partial"), F.lit(0)) + F.lit(zero)).cast("double").alias(alias))


def sum_by_key(df: DataFrame, key: str, value: str, alias: str = "total") -> DataFrame:
    """Sum of non-null ``value`` per ``key``; null keys form one group."""
    return df.groupBy(key).agg(F.sum(value).alias(alias))


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join on differently named keys; null keys never match."""
    return left.join(right, left[left_key] == right[right_key], "inner")


def sort_into_ranges(df: DataFrame, key: str, tie_break: str, ranges: int) -> DataFrame:
    """Rows by ``key`` descending (nulls last), then ``tie_break``, with their ``range_id``.

    Approximate quantiles cut the keys into ``ranges`` ranges of similar size; equal keys share
    a range, and range ``i`` holds greater keys than range ``i + 1``. Each range is sorted by
    many tasks, and the tie-break lets even the rows of one key spread over several.
    """
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    shares = [i / ranges for i in range(1, ranges)]
    cuts = (df.agg(F.percentile_approx(key, shares, 10_000)).first()[0] if shares else None) or []
    passed = sum((F.when(F.col(key) >= F.lit(cut), 0).otherwise(1) for cut in cuts), F.lit(0))
    order = [F.col("range_id"), F.col(key).desc_nulls_last(), F.col(tie_break)]
    return df.withColumn("range_id", passed).repartitionByRange(*order).sortWithinPartitions(*order)


def drop_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` differs from ``value``; null keys and duplicates are kept."""
    return df.where(~F.col(key).eqNullSafe(F.lit(value)))


def intersect_values(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct non-null rows found in both inputs."""
    return a.na.drop().intersect(b.na.drop())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the checkpoint folder and returns it with a short lineage.

    A reliable checkpoint survives executor loss, unlike cached blocks; later stages
    read the saved copy instead of recomputing the whole plan.
    """
    return df.checkpoint(eager=True)


def save_or_restore_snapshot(spark: SparkSession, build, path: str) -> DataFrame:
    """Rows of the snapshot at ``path``; ``build()`` computes and saves them when absent.

    A later run, in any session, reads the saved Parquet instead of recomputing. What a
    run that was killed has left behind is passed over.
    """
    write_once(spark, build, path)
    return read_committed(spark, path)
