"""Running a caller's SQL text over named input tables and storing the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runnel.session import new_work_path
from runnel.sinks import files
from runnel.sources.tables import read_table


def run_sql_to_files(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    sql: str,
    out_path: str,
    fmt: str = "PARQUET",
    args: dict | None = None,
) -> DataFrame:
    """Registers ``inputs`` as temporary views, runs ``sql`` with named parameters
    ``args`` (``:name`` in the text), appends the result to ``out_path`` in ``fmt`` and
    returns it read back. The format is checked before anything runs."""
    if not sql or not sql.strip():
        raise ValueError("sql must not be empty")
    files.spark_format(fmt)
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(sql, args=args or {})
    files.write_by_format(result, out_path, fmt)
    return files.read_by_format(spark, out_path, fmt, result.schema).select(*result.columns)


DEPARTMENT_REPORT_SQL = """
SELECT d.name AS dept_name, count(*) AS people, sum(s.salary) AS total_salary
FROM staff s JOIN departments d ON s.dept_id = d.id
WHERE s.age >= :min_age
GROUP BY d.name
"""


def sql_to_files(spark: SparkSession, tables_dir: str, fmt: str = "PARQUET", min_age: int = 18) -> DataFrame:
    """A department staffing report written by SQL over the staff and department tables
    and stored as files: (dept_name, people, total_salary)."""
    inputs = {name: read_table(spark, tables_dir, name) for name in ("staff", "departments")}
    out = new_work_path(spark, "sql_to_files")
    return run_sql_to_files(spark, inputs, DEPARTMENT_REPORT_SQL, out, fmt, {"min_age": min_age})


SQL_TO_FILES_SQL = """
SELECT d.name AS dept_name, count(*)::BIGINT AS people, sum(s.salary)::DOUBLE AS total_salary
FROM staff s JOIN departments d ON s.dept_id = d.id
WHERE s.age >= 18
GROUP BY d.name
"""
