"""Jobs over landed application log lines (table ``log_lines``: file_path, line).

Log files land in ``/landing/applogs/yyyy/MM/dd/HH/`` folders; the folder names carry the
landing day and hour, so jobs that group by day or hour read them from ``file_path``
instead of parsing every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.fs import path_below
from runnel.operators import text as text_ops
from runnel.session import new_work_path
from runnel.sources.tables import read_table, scan_text

LANDING_ROOT = "/landing/applogs/"
_DAY_RE = r"/landing/applogs/([0-9]{4})/([0-9]{2})/([0-9]{2})/"
_HOUR_RE = r"/landing/applogs/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/"


def landing_day(path_col: str = "file_path"):
    """The date named by the year/month/day folders after the landing root, or null."""
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(path_col, _DAY_RE, 1),
        F.regexp_extract(path_col, _DAY_RE, 2),
        F.regexp_extract(path_col, _DAY_RE, 3),
    )
    return F.try_to_timestamp(ymd, F.lit("yyyy-MM-dd")).cast("date")


def landing_hour(path_col: str = "file_path"):
    """The hour folder (0-23) after the landing root's day folders, or null."""
    h = F.regexp_extract(path_col, _HOUR_RE, 4)
    return F.when(h != "", h.cast("int"))


def _log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


# Token rule shared by the SQL below: split at single spaces, trailing empties dropped,
# an all-space line gives no token, the empty line gives one empty token.
_DUCKDB_TOKENS = (
    "CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every space-separated token over all landed log lines, case-sensitive: (word, count)."""
    return text_ops.word_count(_log_lines(spark, tables_dir).select("line"))


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_DUCKDB_TOKENS}) AS word FROM log_lines)
GROUP BY word
"""


def landed_word_count(spark: SparkSession, landing: str) -> DataFrame:
    """Every space-separated token of the text files in the dated folders below ``landing``:
    (word, count)."""
    return text_ops.word_count(scan_text(spark, landing))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties by code point order: (rank, word, count)."""
    return text_ops.top_words(word_count(spark, tables_dir), k)


TOP_WORDS_SQL = f"""
SELECT rank::INTEGER AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC) AS rank
  FROM (SELECT word, count(*)::BIGINT AS count
        FROM (SELECT unnest({_DUCKDB_TOKENS}) AS word FROM log_lines) GROUP BY word)
) WHERE rank <= 20
"""


def log_word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per landing day taken from the dated folders: (day, word, count)."""
    lines = _log_lines(spark, tables_dir).select(landing_day().alias("day"), "line").where(F.col("day").isNotNull())
    return text_ops.word_count(lines, by=["day"])


LOG_WORD_COUNT_BY_DAY_SQL = f"""
WITH d AS (
  SELECT try_cast(regexp_extract(file_path, '{_DAY_RE}', 1) || '-' ||
                  regexp_extract(file_path, '{_DAY_RE}', 2) || '-' ||
                  regexp_extract(file_path, '{_DAY_RE}', 3) AS DATE) AS day, line
  FROM log_lines)
SELECT day, word, count(*)::BIGINT AS count
FROM (SELECT day, unnest({_DUCKDB_TOKENS}) AS word FROM d WHERE day IS NOT NULL)
GROUP BY day, word
"""


def log_lines_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct files per dated landing folder hour: (day, hour, lines, files)."""
    df = _log_lines(spark, tables_dir).select(
        landing_day().alias("day"), landing_hour().alias("hour"), "file_path"
    )
    df = df.where(F.col("day").isNotNull() & F.col("hour").isNotNull())
    return df.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("file_path").alias("files")
    )


LOG_LINES_BY_FOLDER_SQL = f"""
WITH d AS (
  SELECT try_cast(regexp_extract(file_path, '{_HOUR_RE}', 1) || '-' ||
                  regexp_extract(file_path, '{_HOUR_RE}', 2) || '-' ||
                  regexp_extract(file_path, '{_HOUR_RE}', 3) AS DATE) AS day,
         try_cast(regexp_extract(file_path, '{_HOUR_RE}', 4) AS INTEGER) AS hour,
         file_path
  FROM log_lines)
SELECT day, hour, count(*)::BIGINT AS lines, count(DISTINCT file_path)::BIGINT AS files
FROM d WHERE day IS NOT NULL AND hour IS NOT NULL
GROUP BY day, hour
"""


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of landed log lines, empty and repeated lines included: (rows)."""
    return _log_lines(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


COUNT_ROWS_SQL = "SELECT count(*)::BIGINT AS rows FROM log_lines"


def rebalance(spark: SparkSession, tables_dir: str, partitions: int = 5) -> DataFrame:
    """The log lines spread round-robin over exactly ``partitions`` partitions, rows unchanged."""
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    return _log_lines(spark, tables_dir).select("file_path", "line").repartition(partitions)


REBALANCE_SQL = "SELECT file_path, line FROM log_lines"


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens of all log lines (HyperLogLog++, 1% standard error)."""
    return text_ops.approx_distinct_tokens(_log_lines(spark, tables_dir).select("line"), relative_sd=0.01)


# date, time, level, [worker], message
_ENTRY_RE = (
    r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})[ \t]+([0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})[ \t]+"
    r"([A-Za-z]+)[ \t]+\[([^\]]+)\][ \t]+(.*)"
)


def log_entries(lines: DataFrame) -> DataFrame:
    """Lines (file_path, line) as (file_path, day, logged_at, level, worker, message), one row each.

    ``day`` comes from the dated folders. A line that is no entry, such as one of a stack
    trace, or whose time does not exist keeps its whole text as ``message``; the other
    three columns are null.
    """
    text = F.regexp_replace("line", "\r\\z", "")
    part = lambda number: F.regexp_extract("line", _ENTRY_RE, number)
    stamp = F.try_to_timestamp(F.concat_ws(" ", part(1), part(2), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSS X"))
    timed = lines.select("file_path", text.alias("line")).withColumn("logged_at", stamp)
    of_entry = lambda value: F.when(F.col("logged_at").isNotNull(), value)
    return timed.select(
        "file_path",
        landing_day().alias("day"),
        "logged_at",
        of_entry(F.upper(part(3))).alias("level"),
        of_entry(part(4)).alias("worker"),
        F.coalesce(of_entry(part(5)), "line").alias("message"),
    )


def ingest_landed_logs(spark: SparkSession, landing: str, table_path: str | None = None) -> DataFrame:
    """The log files below the folder ``landing`` as a new table split by day, read back.

    ``file_path`` is each file's path below ``landing``. Only a line feed ends a line. The
    rows of a day are spread over as many files as their size needs.
    """
    lines = scan_text(spark, landing).withColumn("file_path", path_below(spark, "file_path", landing))
    entries = log_entries(lines)
    table_path = table_path or new_work_path(spark, "ingest_landed_logs")
    entries.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(table_path)
    return spark.read.schema(entries.schema).parquet(table_path).select(*entries.columns)


INGEST_LANDED_LOGS_SQL = f"""
WITH l AS (SELECT file_path, regexp_replace(line, '\r$', '') AS line FROM log_lines),
e AS (SELECT *, regexp_extract(line, '{_ENTRY_RE}', ['d', 't', 'level', 'worker', 'message']) AS e FROM l),
t AS (SELECT *, timezone('UTC', try_strptime(e.d || ' ' || e.t, '%Y-%m-%d %H:%M:%S.%g')) AS logged_at FROM e)
SELECT file_path,
       try_cast(regexp_extract(file_path, '{_DAY_RE}', 1) || '-' || regexp_extract(file_path, '{_DAY_RE}', 2) || '-' ||
                regexp_extract(file_path, '{_DAY_RE}', 3) AS DATE) AS day,
       logged_at,
       CASE WHEN logged_at IS NOT NULL THEN upper(e.level) END AS level,
       CASE WHEN logged_at IS NOT NULL THEN e.worker END AS worker,
       CASE WHEN logged_at IS NOT NULL THEN e.message ELSE line END AS message
FROM t
"""
