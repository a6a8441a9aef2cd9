"""User code on the shared tables: a vectorised mapping and predicate, a per-partition
transform, a one-to-many table function, a fold with a merge step, and a per-partition
side effect."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udtf

from runnel.operators import user_code
from runnel.sources.tables import read_table


def balance_cents(balance: pd.Series) -> pd.Series:
    """Balance in whole cents, rounded down."""
    return np.floor(balance * 100).astype("Int64")


def in_credit(balance: pd.Series) -> pd.Series:
    """True for a positive balance."""
    return balance > 0


def udf_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts in credit with their balance in cents, both computed by user functions:
    (id, balance_cents)."""
    cents = user_code.scalar(balance_cents, "bigint")
    credit = user_code.scalar(in_credit, "boolean")
    accounts = read_table(spark, tables_dir, "db_accounts").select("id", "balance")
    return accounts.where(credit("balance")).select("id", cents("balance").alias("balance_cents"))


UDF_SCALAR_SQL = "SELECT id, floor(balance * 100)::BIGINT AS balance_cents FROM db_accounts WHERE balance > 0"


def normalise_gender(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gender codes trimmed of spaces and upper-cased; anything but M or F becomes null."""
    for batch in rows:
        g = batch["gender"].str.strip(" ").str.upper()
        yield pd.DataFrame({"user_id": batch["user_id"], "gender": g.where(g.isin(["M", "F"]), None)})


def udf_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People records with gender codes cleaned by a user transform run on whole
    partitions: (user_id, gender)."""
    staff = read_table(spark, tables_dir, "staff").select("user_id", "gender")
    return user_code.per_partition(staff, normalise_gender, "user_id bigint, gender string")


UDF_PARTITION_SQL = """
SELECT user_id, CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender FROM staff
"""

_PAIR = re.compile(r"([A-Za-z]+)=([0-9]+)")


@udtf(returnType="key string, value string", useArrow=True)
class KeyValuePairs:
    """Every ``name=digits`` token of a line (tokens split at single spaces)."""

    def eval(self, line: str):
        if line is None:
            return
        for token in line.split(" "):
            m = _PAIR.fullmatch(token)
            if m:
                yield m.group(1), m.group(2)


def udtf_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``name=digits`` pair written in the log lines, from a user table function:
    (file_path, key, value)."""
    lines = read_table(spark, tables_dir, "log_lines").select("file_path", "line")
    return user_code.flat_map(lines, KeyValuePairs, "key_value_pairs", ["line"], keep=["file_path"])


UDTF_FLAT_MAP_SQL = """
SELECT file_path, regexp_extract(tok, '^([A-Za-z]+)=([0-9]+)$', 1) AS key,
       regexp_extract(tok, '^([A-Za-z]+)=([0-9]+)$', 2) AS value
FROM (SELECT file_path, unnest(string_split(line, ' ')) AS tok FROM log_lines)
WHERE regexp_full_match(tok, '[A-Za-z]+=[0-9]+')
"""


def udaf_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest salary per department folded from a seed of 0 with user step and merge
    functions: (dept_id, max_salary)."""
    staff = read_table(spark, tables_dir, "staff")
    out = user_code.fold_by_key(staff, "dept_id", "salary", 0.0, max, max, "double")
    return out.withColumnRenamed("result", "max_salary")


UDAF_FOLD_SQL = "SELECT dept_id, greatest(coalesce(max(salary), 0), 0)::DOUBLE AS max_salary FROM staff GROUP BY dept_id"


def foreach_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs a per-partition side effect over people records that tallies rows and ages in
    accumulators (updated once per successful task), then reports them: (rows_seen, age_total)."""
    sc = spark.sparkContext
    rows_seen = sc.accumulator(0)
    age_total = sc.accumulator(0)

    def tally(rows) -> None:
        n = 0
        total = 0
        for r in rows:
            n += 1
            total += r.age or 0
        rows_seen.add(n)
        age_total.add(total)

    user_code.for_each_partition(read_table(spark, tables_dir, "staff").select("age"), tally)
    return spark.createDataFrame([(rows_seen.value, age_total.value)], "rows_seen bigint, age_total bigint")


FOREACH_PARTITION_SQL = "SELECT count(*)::BIGINT AS rows_seen, coalesce(sum(age), 0)::BIGINT AS age_total FROM staff"
