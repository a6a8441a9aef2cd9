"""Readers for named tables in a folder and for the generic file formats."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table ``<tables_dir>/<name>.parquet``.

    Parquet keeps filter pushdown and column pruning, so jobs select what they need and
    Catalyst narrows the scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def scan_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Parquet by path, folder or glob."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def scan_json(
    spark: SparkSession,
    path: str,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    schema: StructType | str | None = None,
) -> DataFrame:
    """JSON lines with an inferred (or given) schema; timestamps in ``timestamp_format``."""
    reader = spark.read.option("timestampFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferTimestamp", "true")
    return reader.json(path)


def scan_text(spark: SparkSession, path: str, recursive: bool = True, line_sep: str | None = "\n") -> DataFrame:
    """One row per line, with the file each line came from.

    Reads every file below ``path`` (landed files sit in dated sub-folders). Lines are
    split at ``\\n`` only by default so that a trailing carriage return stays part of
    the line, as the text was written.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def scan_orc(spark: SparkSession, path: str) -> DataFrame:
    """ORC values with the schema from the file footers."""
    return spark.read.orc(path)


def table_from_rows(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A small literal table with a declared schema (parameters, lookup rows, fixtures)."""
    return spark.createDataFrame(list(rows), schema)
