"""Jobs over the account tables: ``db_accounts``, ``staff`` (people) and ``departments``.

Folds, keyed sums, joins, ordered ranges, repeatable limits, snapshots, append-only
format round trips and imports from a database.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.text import truncate_preview
from runnel.operators import relational as rel
from runnel.session import new_work_path, shared_dir
from runnel.sinks import files
from runnel.sources.jdbc import read_jdbc_ranged
from runnel.sources.resync import DatabaseTable, resync, row_digest
from runnel.sources.tables import read_table

ACCOUNT_COLUMNS = ["id", "name", "note", "balance", "opened_at", "updated_at"]
ACCOUNT_SCHEMA = "id bigint, name string, note string, balance double, opened_at timestamp, updated_at timestamp"


def fold_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest account balance folded from a seed of 0: (max_balance)."""
    return rel.fold_max(read_table(spark, tables_dir, "db_accounts"), "balance", 0.0, "max_balance")


FOLD_MAX_SQL = "SELECT greatest(coalesce(max(balance), 0), 0)::DOUBLE AS max_balance FROM db_accounts"


def fold_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all ages folded from a seed of 0: (total_age)."""
    return rel.fold_sum(read_table(spark, tables_dir, "staff"), "age", 0, "total_age").select(
        F.col("total_age").cast("bigint").alias("total_age")
    )


FOLD_SUM_SQL = "SELECT coalesce(sum(age), 0)::BIGINT AS total_age FROM staff"


def tree_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total salary over (dept_id, salary) pairs merged in two levels, seeded with 0."""
    staff = read_table(spark, tables_dir, "staff")
    return rel.tree_sum(staff, "dept_id", "salary", 0.0, alias="total_salary")


TREE_AGGREGATE_SQL = "SELECT coalesce(sum(salary), 0)::DOUBLE AS total_salary FROM staff"


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary total per department id, null ids as one group: (dept_id, total_salary)."""
    return rel.sum_by_key(read_table(spark, tables_dir, "staff"), "dept_id", "salary", "total_salary")


SUM_BY_KEY_SQL = "SELECT dept_id, sum(salary)::DOUBLE AS total_salary FROM staff GROUP BY dept_id"


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts joined to people records on id = user_id, matched pairs only."""
    accounts = read_table(spark, tables_dir, "db_accounts").select("id", "name")
    staff = read_table(spark, tables_dir, "staff").select("user_id", "age", "dept_id", "gender", "salary")
    joined = rel.join_inner(accounts, staff, "id", "user_id")
    return joined.select("id", "name", "age", "dept_id", "gender", "salary")


JOIN_INNER_SQL = """
SELECT a.id, a.name, s.age, s.dept_id, s.gender, s.salary
FROM db_accounts a JOIN staff s ON a.id = s.user_id
"""


def join_dimension_stats(spark: SparkSession, tables_dir: str, min_age_exclusive: int = 30) -> DataFrame:
    """People older than 30 joined to their department: average salary and top age per
    department name and gender.

    Adaptive execution chooses the join from the measured size of the departments.
    """
    staff = read_table(spark, tables_dir, "staff").where(F.col("age") > min_age_exclusive)
    depts = read_table(spark, tables_dir, "departments").select(F.col("id"), F.col("name").alias("dept_name"))
    joined = staff.join(depts, staff["dept_id"] == depts["id"], "inner")
    return joined.groupBy("dept_name", "gender").agg(
        F.avg("salary").alias("avg_salary"), F.max("age").alias("max_age")
    )


JOIN_DIMENSION_STATS_SQL = """
SELECT d.name AS dept_name, s.gender, avg(s.salary)::DOUBLE AS avg_salary, max(s.age)::BIGINT AS max_age
FROM staff s JOIN departments d ON s.dept_id = d.id
WHERE s.age > 30
GROUP BY d.name, s.gender
"""


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the smallest id: (id, name)."""
    return read_table(spark, tables_dir, "db_accounts").select("id", "name").orderBy("id").limit(n)


LIMIT_ROWS_SQL = "SELECT id, name FROM db_accounts ORDER BY id LIMIT 10"


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20, width: int = 20) -> DataFrame:
    """Prints the account schema and returns the first ``n`` accounts by id with notes cut short."""
    accounts = read_table(spark, tables_dir, "db_accounts")
    accounts.printSchema()
    return accounts.orderBy("id").limit(n).select("id", "name", truncate_preview("note", width).alias("note_preview"))


PREVIEW_ROWS_SQL = """
SELECT id, name,
       CASE WHEN length(note) > 20 THEN substr(note, 1, 17) || '...' ELSE note END AS note_preview
FROM db_accounts ORDER BY id LIMIT 20
"""


def sort_by(spark: SparkSession, tables_dir: str, ranges: int = 3) -> DataFrame:
    """Accounts by balance descending (nulls last) in ``ranges`` ordered ranges.

    Writes a folder of sorted files per range, then returns (id, balance, range_id) read back in
    range order, each range by balance descending then id.
    """
    accounts = read_table(spark, tables_dir, "db_accounts").select("id", "balance")
    path = new_work_path(spark, "sort_by")
    rel.sort_into_ranges(accounts, "balance", "id", ranges).write.partitionBy("range_id").parquet(path)
    back = spark.read.schema("id bigint, balance double, range_id int").parquet(path)
    return back.orderBy(F.col("range_id"), F.col("balance").desc_nulls_last(), F.col("id")).select(
        "id", "balance", F.col("range_id").cast("int").alias("range_id")
    )


def snapshot_restore(spark: SparkSession, tables_dir: str, drop: int = 30) -> DataFrame:
    """(age, user_id) pairs without key ``drop``, saved as a named snapshot on first run and
    read back from it on every later run: (key, value)."""

    def build() -> DataFrame:
        staff = read_table(spark, tables_dir, "staff")
        pairs = staff.select(F.col("age").alias("key"), F.col("user_id").alias("value"))
        return rel.drop_key(pairs, "key", drop)

    tag = hashlib.sha256(f"{tables_dir.rstrip('/')}|staff|{drop}".encode()).hexdigest()[:16]
    path = f"{shared_dir(spark)}/runnel/snapshots/staff_keyed_by_age_{tag}"
    return rel.save_or_restore_snapshot(spark, build, path)


SNAPSHOT_RESTORE_SQL = "SELECT age AS key, user_id AS value FROM staff WHERE age IS DISTINCT FROM 30"


def write_orc_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts appended twice to a new ORC folder, read back: every row twice."""
    accounts = read_table(spark, tables_dir, "db_accounts").select(*ACCOUNT_COLUMNS)
    path = new_work_path(spark, "write_orc_append")
    files.write_orc_append(accounts, path)
    files.write_orc_append(accounts, path)
    return spark.read.orc(path).select(*ACCOUNT_COLUMNS)


WRITE_ORC_APPEND_SQL = f"""
SELECT {", ".join(ACCOUNT_COLUMNS)} FROM db_accounts
UNION ALL
SELECT {", ".join(ACCOUNT_COLUMNS)} FROM db_accounts
"""


def write_csv_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts' id, name, note appended twice as headerless CSV and read back as text."""
    accounts = read_table(spark, tables_dir, "db_accounts").select(
        F.col("id").cast("string").alias("id"), "name", "note"
    )
    path = new_work_path(spark, "write_csv_append")
    files.write_csv_append(accounts, path)
    files.write_csv_append(accounts, path)
    return files.read_csv(spark, path, "id string, name string, note string")


WRITE_CSV_APPEND_SQL = """
SELECT CAST(id AS VARCHAR) AS id, name, note FROM db_accounts
UNION ALL
SELECT CAST(id AS VARCHAR) AS id, name, note FROM db_accounts
"""


def write_by_format(spark: SparkSession, tables_dir: str, fmt: str = "ORC") -> DataFrame:
    """Accounts appended in ``fmt`` (ORC by default) to a new folder and read back."""
    files.spark_format(fmt)
    accounts = read_table(spark, tables_dir, "db_accounts").select(*ACCOUNT_COLUMNS)
    path = new_work_path(spark, "write_by_format")
    files.write_by_format(accounts, path, fmt)
    return files.read_by_format(spark, path, fmt, ACCOUNT_SCHEMA).select(*ACCOUNT_COLUMNS)


WRITE_BY_FORMAT_SQL = f"SELECT {', '.join(ACCOUNT_COLUMNS)} FROM db_accounts"


def import_jdbc_files(
    spark: SparkSession,
    url: str,
    table: str,
    out_path: str,
    key: str = "id",
    readers: int = 4,
    fmt: str = "ORC",
    properties: dict | None = None,
) -> DataFrame:
    """A whole database table read by ``readers`` range-partitioned readers on ``key``,
    appended to ``out_path`` in ``fmt`` and read back."""
    files.spark_format(fmt)
    source = read_jdbc_ranged(spark, url, table, key, readers, properties)
    columns = source.columns
    files.write_by_format(source, out_path, fmt)
    return files.read_by_format(spark, out_path, fmt, source.schema).select(*columns)


IMPORT_JDBC_FILES_SQL = WRITE_BY_FORMAT_SQL


def resync_accounts(
    spark: SparkSession,
    url: str,
    table: str,
    imported: DataFrame,
    out_path: str,
    digest: str,
    readers: int = 4,
    properties: dict | None = None,
) -> DataFrame:
    """An earlier import of the accounts brought up to date in the new folder ``out_path``:
    (id, change) for each account that was added, removed or changed.

    ``digest`` is the database's SQL for the digest of a row, from the texts of name, note,
    balance, opened_at and updated_at (UTC, as ``2024-01-31 10:00:00.000000``); see
    :func:`runnel.sources.resync.row_digest`.
    """
    times = [F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") for c in ("opened_at", "updated_at")]
    ours = row_digest(F.col("name"), F.col("note"), F.col("balance").cast("string"), *times)
    return resync(DatabaseTable(spark, url, table, "id", digest, readers, properties), imported, ours, out_path)


def save_by_id(df: DataFrame, table: str, buckets: int) -> DataFrame:
    """``df`` as a catalogue table arranged by ``id``. Tables saved with the same number of
    buckets join on ``id``, and group by it, without a shuffle."""
    arranged = df.repartition(buckets, "id")  # one file for each bucket
    arranged.write.bucketBy(buckets, "id").sortBy("id").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def people_of_accounts(accounts: DataFrame, people: DataFrame, departments: DataFrame) -> DataFrame:
    """Accounts (id, name) with their people (id, dept_id, people): see :func:`account_people`."""
    named = people.join(departments.select(F.col("id").alias("dept_id"), F.col("name").alias("dept_name")), "dept_id", "left")
    gathered = named.groupBy("id").agg(F.sum("people").alias("people"), F.array_sort(F.collect_set("dept_name")).alias("dept_names"))
    both = accounts.withColumn("has_account", F.lit(True)).join(gathered, "id", "full")
    return both.select(
        "id",
        F.coalesce("has_account", F.lit(False)).alias("has_account"),
        "name",
        F.coalesce("people", F.lit(0)).cast("long").alias("people"),
        F.coalesce("dept_names", F.array().cast("array<string>")).alias("dept_names"),
    )


def account_people(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """Every account with the number of its people and their departments, accounts without people
    and people without an account included: (id, has_account, name, people, dept_names).

    Accounts and people are saved once, both arranged by account id in ``buckets`` buckets. People
    are counted by department first, so an account with very many people is a few rows.
    """
    staff = read_table(spark, tables_dir, "staff").select("user_id", "age", "dept_id", "gender", "salary").distinct()
    counted = staff.groupBy(F.col("user_id").alias("id"), "dept_id").agg(F.count("*").alias("people"))
    run = uuid.uuid4().hex
    accounts = save_by_id(read_table(spark, tables_dir, "db_accounts").select("id", "name"), f"accounts_{run}", buckets)
    people = save_by_id(counted, f"people_{run}", buckets)
    return people_of_accounts(accounts, people, read_table(spark, tables_dir, "departments"))


ACCOUNT_PEOPLE_SQL = """
WITH p AS (SELECT s.user_id AS id, count(*)::BIGINT AS people, list(DISTINCT d.name ORDER BY d.name) FILTER (d.name IS NOT NULL) AS dept_names
           FROM (SELECT DISTINCT * FROM staff) s LEFT JOIN departments d ON s.dept_id = d.id GROUP BY s.user_id)
SELECT coalesce(a.id, p.id) AS id, a.id IS NOT NULL AS has_account, a.name, coalesce(people, 0) AS people, coalesce(dept_names, []) AS dept_names
FROM db_accounts a FULL JOIN p ON a.id = p.id
"""
