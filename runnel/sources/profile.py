"""Profiles of columnar datasets: fields, types and row counts, per dataset and per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def profile(df: DataFrame) -> DataFrame:
    """One row per top-level field in schema order: (position, field, data_type, rows),
    where rows is the dataset's total row count. Field names and types come from the
    file footers; only the count reads data."""
    fields = [
        F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("data_type")
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.inline(F.array(*fields)), "rows")


def rows_per_file(df: DataFrame) -> DataFrame:
    """Row count of every data file behind ``df``: (file, rows)."""
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def profile_files(spark: SparkSession, path: str, fmt: str = "parquet", side_table: str | None = None) -> DataFrame:
    """Profile of the ORC, Parquet or other columnar files at ``path``; with
    ``side_table`` the per-file row counts are written there as Parquet."""
    df = spark.read.format(fmt).load(path)
    if side_table:
        rows_per_file(df).write.mode("errorifexists").parquet(side_table)
    return profile(df)
