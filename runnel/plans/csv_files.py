"""Loading landed CSV files (table ``csv_lines``: file_path, line) with a width check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.session import new_work_path, stored
from runnel.sources.csv import checked_csv
from runnel.sources.tables import read_table

ACCOUNT_CSV_HEADER = "id,name,note"


def checked_csv_load(
    spark: SparkSession, tables_dir: str, header: str = ACCOUNT_CSV_HEADER, rejects_path: str | None = None
) -> DataFrame:
    """Rows of headed CSV lines whose width matches the header: (file_path, id, name,
    note). Other lines are written, with their file path, to a reject table."""
    lines = read_table(spark, tables_dir, "csv_lines")
    rows, rejects = checked_csv(lines, header, keep=["file_path"])
    rejects_path = rejects_path or new_work_path(spark, "checked_csv_load_rejects")
    rejects.write.mode("errorifexists").parquet(rejects_path)
    return rows


def merge_csv_deliveries(
    spark: SparkSession, tables_dir: str, header: str = ACCOUNT_CSV_HEADER, rejects_path: str | None = None
) -> DataFrame:
    """The accounts with names and notes as last delivered, and the accounts only delivered:
    (id, name, note, balance, opened_at), as a new table.

    Of several deliveries of an id, the one in the file with the greatest path counts (paths
    hold the date), then the one with the greatest name and note. It replaces both, even by
    null. Lines of another width than the header and rows whose id is no 64-bit integer go
    to a reject table: (file_path, line, reason).
    """
    lines = read_table(spark, tables_dir, "csv_lines").withColumn("landed", F.col("line"))
    rows, misfits = checked_csv(lines, header, keep=["file_path", "landed"])
    digits = F.trim("id")
    number = F.when(digits.rlike(r"^-?[0-9]+\z"), digits.try_cast("bigint"))
    rows = rows.withColumn("id", number)
    rejects = misfits.select("file_path", F.col("landed").alias("line"), F.lit("width").alias("reason")).unionByName(
        rows.where("id IS NULL").select("file_path", F.col("landed").alias("line"), F.lit("id").alias("reason"))
    )
    rejects.write.mode("errorifexists").parquet(rejects_path or new_work_path(spark, "merge_csv_deliveries_rejects"))
    # null is lower than any text in a struct
    last = rows.where("id IS NOT NULL").groupBy("id").agg(F.max(F.struct("file_path", "name", "note")).alias("last"))
    accounts = read_table(spark, tables_dir, "db_accounts").select("id", "name", "note", "balance", "opened_at")
    newest = lambda column: F.when(F.col("last").isNotNull(), F.col(f"last.{column}")).otherwise(F.col(column)).alias(column)
    merged = accounts.join(last, "id", "full").select("id", newest("name"), newest("note"), "balance", "opened_at")
    return stored(merged, "merge_csv_deliveries")
