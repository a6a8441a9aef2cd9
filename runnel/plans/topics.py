"""Batch jobs over records landed from a message broker (table ``topic_records``).

Columns follow the broker source: key, value (binary), topic, partition, offset,
timestamp, timestampType. Topics ``trip-updates``, ``crew-notes``, ``gate-alerts`` carry
JSON; ``audit-trail`` carries plain text. One key holds about a tenth of all rows and
about an eighth of keys are null, so per-key work pre-aggregates before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.functions import json as J
from runnel.functions.keys import route_partition
from runnel.session import new_work_path, stored_apart
from runnel.sources.profile import profile_files
from runnel.sources.tables import read_table, table_path

JSON_TOPICS = ["trip-updates", "crew-notes", "gate-alerts"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def key_text(col: str = "key"):
    """Message key bytes as UTF-8 text, exactly as sent (no trimming)."""
    return F.col(col).cast("string")


def dataset_profile(spark: SparkSession, tables_dir: str, side_table: str | None = None) -> DataFrame:
    """Field names, SQL types and the total row count of the topic dataset; row counts per
    data file are written as a side table."""
    side_table = side_table or new_work_path(spark, "dataset_profile_files")
    return profile_files(spark, table_path(tables_dir, "topic_records"), "parquet", side_table)


DATASET_PROFILE_SQL = """
SELECT p.position::INTEGER AS position, p.field, p.data_type, c.rows
FROM (VALUES (0, 'key', 'binary'), (1, 'value', 'binary'), (2, 'topic', 'string'), (3, 'partition', 'int'),
             (4, 'offset', 'bigint'), (5, 'timestamp', 'timestamp'), (6, 'timestampType', 'int'))
     AS p(position, field, data_type),
     (SELECT count(*)::BIGINT AS rows FROM topic_records) AS c
"""


def collect_sorted(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per key, every value in ascending order with duplicates kept.

    Values are first counted per (key, value) — a partial aggregate that runs before the
    shuffle and spreads a hot key over many reducers by value — so the per-key step
    gathers distinct values with their counts rather than every raw row.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    gathered = counted.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_vs"))
    return gathered.select(key, F.flatten(F.transform("_vs", lambda e: F.array_repeat(e["v"], e["n"]))).alias(alias))


def group_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offset recorded under each message key, ascending, copies kept: (key, offsets)."""
    df = _records(spark, tables_dir).select(key_text().alias("key"), "offset")
    return collect_sorted(df, "key", "offset", "offsets")


GROUP_COLLECT_SQL = """
SELECT decode(key) AS key, list("offset" ORDER BY "offset") AS offsets FROM topic_records GROUP BY 1
"""

RESERVED_KEYS = ["10000", "11111"]


def route(df: DataFrame, partitions: int = 5, reserved: list[str] | None = None) -> DataFrame:
    """Adds ``target_partition`` and ``reject_reason`` for the text column ``key``."""
    target, reason = route_partition(F.col("key"), partitions, RESERVED_KEYS if reserved is None else reserved)
    return df.withColumn("target_partition", target).withColumn("reject_reason", reason)


def route_by_prefix(
    spark: SparkSession, tables_dir: str, partitions: int = 5, reserved: list[str] | None = None, rejects_path: str | None = None
) -> DataFrame:
    """Each keyed record's target partition: reserved keys to the last, others by a base-31
    hash of the first three characters; rejected records go to a reject table with their
    reason. (topic, partition, offset, key, target_partition)."""
    if partitions < 2:
        raise ValueError("routing needs at least 2 partitions")
    routed = route(_records(spark, tables_dir).select("topic", "partition", "offset", key_text().alias("key")), partitions, reserved)
    rejects_path = rejects_path or new_work_path(spark, "route_by_prefix_rejects")
    kept, rejected = stored_apart(routed, F.col("reject_reason").isNull(), "route_by_prefix")
    rejected.drop("target_partition").write.mode("errorifexists").parquet(rejects_path)
    return kept.select("topic", "partition", "offset", "key", "target_partition")


_ROUTE_SQL = """
WITH k AS (SELECT topic, "partition", "offset", decode(key) AS key FROM topic_records)
SELECT topic, "partition", "offset", key,
  CASE WHEN key IN ('10000', '11111') THEN 4
       WHEN key IS NULL OR length(key) < 3 THEN NULL
       ELSE ((961 * unicode(substr(key, 1, 1)) + 31 * unicode(substr(key, 2, 1)) + unicode(substr(key, 3, 1))) % 4)::INTEGER
  END AS target_partition
FROM k
"""

ROUTE_BY_PREFIX_SQL = f"SELECT * FROM ({_ROUTE_SQL}) WHERE target_partition IS NOT NULL"


def hot_key_report(spark: SparkSession, tables_dir: str, partitions: int = 5) -> DataFrame:
    """Records per target partition under prefix routing, rejected rows as one null group,
    with each group's share of all rows: (target_partition, records, share)."""
    routed = route(_records(spark, tables_dir).select(key_text().alias("key")), partitions)
    counts = routed.groupBy("target_partition").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy(F.lit(0)))
    return counts.select("target_partition", "records", (F.col("records") / total).alias("share"))


HOT_KEY_REPORT_SQL = f"""
SELECT target_partition, count(*)::BIGINT AS records, count(*) / sum(count(*)) OVER () AS share
FROM ({_ROUTE_SQL}) GROUP BY target_partition
"""

ROUTED_ORDER = ["target_partition", "timestamp", "topic", "partition", "offset"]


def write_routed(records: DataFrame, path: str) -> None:
    """Stores records with a ``target_partition`` in a folder for each partition, in the order of
    time, topic, partition and offset.

    Records are dealt to tasks by ranges of that order, so a partition that holds most of them is
    the work of many tasks. A task writes a segment of each partition it has; how many records
    lie before a segment is kept in a small table beside them, and with it every record has its
    offset in the partition without being numbered in one place.
    """
    ranged = records.repartitionByRange(*ROUTED_ORDER).sortWithinPartitions(*ROUTED_ORDER)
    ranged.withColumn("place", F.monotonically_increasing_id()).write.partitionBy("target_partition").parquet(f"{path}/records")
    task = F.shiftright("place", 33).alias("segment")
    segments = records.sparkSession.read.parquet(f"{path}/records").groupBy("target_partition", task).agg(F.min("place").alias("first"), F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy("target_partition").orderBy("segment")) - F.col("held")
    segments.select("target_partition", "segment", "first", before.alias("before")).write.parquet(f"{path}/segments")


def read_routed(spark: SparkSession, path: str, target_partition: int | None = None) -> DataFrame:
    """Records stored by :func:`write_routed` with their ``target_offset``, of all partitions or
    of one, whose folder alone is then read."""
    chosen = F.lit(True) if target_partition is None else F.col("target_partition") == target_partition
    records, segments = (spark.read.parquet(f"{path}/{name}").where(chosen) for name in ("records", "segments"))
    placed = records.withColumn("segment", F.shiftright("place", 33)).join(segments, ["target_partition", "segment"])
    return placed.withColumn("target_offset", F.col("before") + F.col("place") - F.col("first")).drop("segment", "place", "first", "before")


def build_routed_topic(spark: SparkSession, tables_dir: str, partitions: int = 5, reserved: list[str] | None = None) -> DataFrame:
    """All topics rewritten as one whose partitions follow prefix routing, as read back:
    (target_partition, target_offset, topic, partition, offset, key, value)."""
    target, reason = route_partition(key_text(), partitions, RESERVED_KEYS if reserved is None else reserved)
    records = _records(spark, tables_dir).select("topic", "partition", "offset", "timestamp", "key", "value", target.alias("target_partition")).where(reason.isNull())
    path = new_work_path(spark, "build_routed_topic")
    write_routed(records, path)
    return read_routed(spark, path).select("target_partition", "target_offset", "topic", "partition", "offset", "key", "value")


BUILD_ROUTED_TOPIC_SQL = """
WITH k AS (SELECT *, decode(key) AS k FROM topic_records),
t AS (SELECT *, CASE WHEN k IN ('10000', '11111') THEN 4 WHEN length(k) >= 3
                     THEN ((961 * unicode(substr(k, 1, 1)) + 31 * unicode(substr(k, 2, 1)) + unicode(substr(k, 3, 1))) % 4)::INTEGER
                END AS target_partition FROM k)
SELECT target_partition, row_number() OVER (PARTITION BY target_partition ORDER BY "timestamp", topic, "partition", "offset") - 1 AS target_offset,
       topic, "partition", "offset", key, value
FROM t WHERE target_partition IS NOT NULL
"""

AUDIT_TARGETS = ["audit-copy", "audit-archive"]


def fan_out(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Each message once per target topic, without a key: (topic, value, key)."""
    if not topics:
        raise ValueError("at least one target topic is needed")
    return messages.select(
        F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"),
        F.col("value"),
        F.lit(None).cast("binary").alias("key"),
    )


def publish(df: DataFrame, sink_format: str = "parquet", path: str | None = None, options: dict | None = None) -> None:
    """Sends (topic, value, key) records. With ``kafka`` each row goes to its ``topic``
    and any send error fails the write; with a file format the records are appended to
    ``path``."""
    opts = dict(options or {})
    if sink_format == "kafka":
        df.write.format("kafka").options(**opts).save()
    else:
        if not path:
            raise ValueError("a file sink needs a path")
        df.write.mode("append").format(sink_format).options(**opts).save(path)


def publish_topics(
    spark: SparkSession, tables_dir: str, topics: list[str] | None = None, sink_format: str = "parquet", path: str | None = None
) -> DataFrame:
    """Every audit message, copies included, sent without a key to each target topic;
    returns what the file sink holds afterwards: (topic, value, key)."""
    topics = topics or AUDIT_TARGETS
    audit = _records(spark, tables_dir).where((F.col("topic") == "audit-trail") & F.col("value").isNotNull())
    out = fan_out(audit.select("value"), topics)
    path = path or new_work_path(spark, "publish_topics")
    publish(out, sink_format, path)
    return spark.read.format(sink_format).load(path).select("topic", "value", "key")


PUBLISH_TOPICS_SQL = """
SELECT t.topic, r.value, NULL::BLOB AS key
FROM topic_records r, (VALUES ('audit-copy'), ('audit-archive')) AS t(topic)
WHERE r.topic = 'audit-trail' AND r.value IS NOT NULL
"""

TRIP_STRING_FIELDS = ["airport", "departure", "arrival", "reason"]


def parse_trip_fields(df: DataFrame) -> DataFrame:
    """Adds typed trip fields parsed from the UTF-8 JSON ``value``; ``doc`` is null for
    values that are not JSON objects."""
    text = F.try_validate_utf8(F.col("value").cast("string"))
    parsed = df.withColumn("doc", J.parse_object(text))
    cols = [J.string_field(F.col("doc"), f).alias(f) for f in TRIP_STRING_FIELDS]
    return parsed.select(
        "*", *cols, J.integer_field(F.col("doc"), "participants").alias("participants"), J.string_field(F.col("doc"), "ts").alias("ts")
    )


def parse_json_fields(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed fields of trip, crew and gate records: (topic, partition, offset, airport,
    departure, arrival, reason, participants, ts); other values are quarantined."""
    chosen = _records(spark, tables_dir).where(F.col("topic").isin(JSON_TOPICS))
    parsed = parse_trip_fields(chosen.select("topic", "partition", "offset", "value"))
    quarantine = quarantine or new_work_path(spark, "parse_json_fields_quarantine")
    is_object = F.col("doc").isNotNull()
    parsed = parsed.select(
        "topic", "partition", "offset", *TRIP_STRING_FIELDS, "participants", "ts",
        F.when(~is_object, F.col("value")).alias("value"), is_object.alias("is_object"),
    )
    typed, others = stored_apart(parsed, F.col("is_object"), "parse_json_fields")
    others.select("topic", "partition", "offset", "value").write.mode("errorifexists").parquet(quarantine)
    return typed.select(
        "topic", "partition", "offset", *TRIP_STRING_FIELDS, "participants", "ts"
    )


def _str_sql(f: str) -> str:
    return f"CASE WHEN json_type(v, '$.{f}') = 'VARCHAR' THEN v->>'$.{f}' END AS {f}"


PARSE_JSON_FIELDS_SQL = f"""
WITH t AS (SELECT topic, "partition", "offset", try(decode(value)) AS v FROM topic_records
           WHERE topic IN ('trip-updates', 'crew-notes', 'gate-alerts'))
SELECT topic, "partition", "offset", {", ".join(_str_sql(f) for f in TRIP_STRING_FIELDS)},
       CASE WHEN json_type(v, '$.participants') IN ('BIGINT', 'UBIGINT') THEN (v->>'$.participants')::BIGINT END AS participants,
       CASE WHEN json_type(v, '$.ts') = 'VARCHAR' THEN v->>'$.ts' END AS ts
FROM t WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
"""

QUANTILES = [0.5, 0.9, 0.99]


def approx_value_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Estimated message-size quantiles (0.5, 0.9, 0.99) in bytes over non-null values,
    copies included; rank error at most N/accuracy: (quantile, value_bytes)."""
    sizes = _records(spark, tables_dir).where(F.col("value").isNotNull()).select(F.octet_length("value").alias("n"))
    q = sizes.agg(F.percentile_approx("n", QUANTILES, accuracy).alias("q"))
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    return q.select(F.inline(F.arrays_zip(probs.alias("quantile"), F.col("q").cast("array<bigint>").alias("value_bytes"))))
