"""Jobs over Word files as a file listing returns them (table ``word_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators import office
from runnel.session import new_work_path
from runnel.sources.tables import read_table


def _word_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_files")


def extract_docx_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraph text of every readable .docx, one row per non-empty paragraph; any other
    file gives one row with an error: (path, paragraph, text, error)."""
    return office.extract_text(_word_files(spark, tables_dir).select("path", "content"))


def extract_docx_images(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Embedded pictures named by content hash, one row per picture per file; unreadable
    files give an error row. Each distinct picture is written once to a picture store:
    (path, name, ext, bytes, error).

    Files are unpacked once: the rows are written, and both the store and the result
    are read from them.
    """
    out_path = out_path or new_work_path(spark, "extract_docx_images")
    images = office.extract_images(_word_files(spark, tables_dir).select("path", "content"))
    images.write.mode("errorifexists").parquet(f"{out_path}/rows")
    rows = spark.read.parquet(f"{out_path}/rows")
    distinct = rows.where(F.col("error").isNull()).select("name", "ext", "bytes").dropDuplicates(["name"])
    distinct.write.mode("errorifexists").parquet(f"{out_path}/pictures")
    return rows.select("path", "name", "ext", "bytes", "error")
