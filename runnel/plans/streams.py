"""Streaming jobs over the landed broker records, log lines and index writes.

Each job reads its table as a file stream (new files landing in the folder are picked up
on the next trigger), runs every available micro-batch, and returns its sink read back.
Checkpoints live next to the sink below the shared work folder.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.fs import child_names, read_batches, write_text
from runnel.functions import json as J
from runnel.session import new_work_path
from runnel.sources.tables import read_table, table_path
from runnel.streaming import jobs
from runnel.streaming.documents import json_documents, read_documents, save_documents
from runnel.streaming.feed import feed_appender, feed_stream
from runnel.streaming.sessions import TOPIC_PATH, Fold, sessions
from runnel.streaming.sources import file_stream

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_stream(spark, table_path(tables_dir, "topic_records"))


def _run(df: DataFrame, job: str, mode: str = "append") -> tuple[DataFrame, str]:
    spark = df.sparkSession
    base = new_work_path(spark, job)
    jobs.run_available(df, f"{base}/out", f"{base}/checkpoint", mode=mode)
    return spark.read.parquet(f"{base}/out"), base


def topic_relay(spark: SparkSession, tables_dir: str, suffix: str = "_of_spark") -> DataFrame:
    """Every record relayed to ``<topic><suffix>`` with a suffixed value and no key, as the
    sink holds it after the stream has caught up: (topic, value, key)."""
    out, _ = _run(jobs.relay(_topic_stream(spark, tables_dir), suffix), "topic_relay")
    return out.select("topic", "value", "key")


TOPIC_RELAY_SQL = """
SELECT topic || '_of_spark' AS topic,
       CASE WHEN value IS NULL THEN NULL ELSE value || encode('_of_spark') END AS value,
       NULL::BLOB AS key
FROM topic_records
"""


def stream_dedup_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with redelivered copies dropped, keyed by (topic, partition, offset), state
    bounded by a one-hour watermark: the seven broker columns."""
    deduped = jobs.drop_redelivered(_topic_stream(spark, tables_dir), ["topic", "partition", "offset"], "timestamp", "1 hour")
    out, _ = _run(deduped, "stream_dedup_redelivered")
    return out.select(*TOPIC_COLUMNS)


STREAM_DEDUP_REDELIVERED_SQL = 'SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM topic_records'


def stream_late_records(spark: SparkSession, tables_dir: str, threshold_seconds: int = 600) -> DataFrame:
    """Records whose JSON event time lags the broker timestamp by more than the threshold:
    (topic, partition, offset, event_time, record_time, lag_seconds)."""
    out, _ = _run(jobs.late_records(_topic_stream(spark, tables_dir), threshold_seconds), "stream_late_records")
    return out.select("topic", "partition", "offset", "event_time", "record_time", "lag_seconds")


STREAM_LATE_RECORDS_SQL = """
WITH t AS (SELECT topic, "partition", "offset", "timestamp" AS record_time, try(decode(value)) AS v FROM topic_records),
e AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.ts') = 'VARCHAR'
                     THEN timezone('UTC', try_strptime(v->>'$.ts', '%Y-%m-%d %H:%M:%S')) END AS event_time FROM t)
SELECT topic, "partition", "offset", event_time, record_time,
       floor((epoch_us(record_time) - epoch_us(event_time)) / 1000000)::BIGINT AS lag_seconds
FROM e WHERE event_time IS NOT NULL AND epoch_us(record_time) - epoch_us(event_time) > 600000000
"""


def stream_batch_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs a per-batch transform that flattens records and tags each with its micro-batch
    time; each batch is written once under its batch id: (topic, partition, offset, batch_time)."""
    base = new_work_path(spark, "stream_batch_apply")
    writer = jobs.idempotent_batch_writer(f"{base}/out")

    def apply(batch: DataFrame, batch_id: int) -> None:
        writer(jobs.tag_batch_time(batch), batch_id)

    jobs.run_available(_topic_stream(spark, tables_dir), None, f"{base}/checkpoint", foreach_batch=apply)
    return read_batches(spark, f"{base}/out").select("topic", "partition", "offset", "batch_time")


def parse_trip(batch: DataFrame) -> DataFrame:
    """Trip records as (id, _order, _doc); id is null for values that are not JSON
    objects with an integer id."""
    doc = J.parse_object(F.try_validate_utf8(F.col("value").cast("string")))
    parsed = batch.select("timestamp", "partition", "offset", "value", doc.alias("d"))
    return parsed.select(
        J.integer_field(F.col("d"), "id").alias("id"),
        F.struct("timestamp", "partition", "offset").alias("_order"),
        F.struct(
            J.string_field(F.col("d"), "departure").alias("departure"),
            J.string_field(F.col("d"), "arrival").alias("arrival"),
            J.string_field(F.col("d"), "reason").alias("reason"),
            J.integer_field(F.col("d"), "participants").alias("participants"),
            J.string_field(F.col("d"), "ts").alias("ts"),
        ).alias("_doc"),
        "value",
    )


def stream_json_index(spark: SparkSession, tables_dir: str, topic: str = "trip-updates") -> DataFrame:
    """Indexes streamed trip records by their integer id; the record with the greatest
    (timestamp, partition, offset) replaces the whole document. Each micro-batch upserts
    its winners, so replays change nothing; other values are quarantined:
    (id, departure, arrival, reason, participants, ts)."""
    base = new_work_path(spark, "stream_json_index")
    stream = _topic_stream(spark, tables_dir).where(F.col("topic") == F.lit(topic))
    writer = jobs.upsert_deltas_writer(f"{base}/index", f"{base}/quarantine", parse_trip)
    jobs.run_available(stream, None, f"{base}/checkpoint", foreach_batch=writer)
    return jobs.current_documents(spark, f"{base}/index").select("id", "departure", "arrival", "reason", "participants", "ts")


def _str(f: str) -> str:
    return f"CASE WHEN json_type(v, '$.{f}') = 'VARCHAR' THEN v->>'$.{f}' END AS {f}"


STREAM_JSON_INDEX_SQL = f"""
WITH t AS (SELECT "timestamp" AS t0, "partition" AS p, "offset" AS o, try(decode(value)) AS v
           FROM topic_records WHERE topic = 'trip-updates'),
d AS (SELECT * FROM t WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
                            AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')),
r AS (SELECT (v->>'$.id')::BIGINT AS id, {_str("departure")}, {_str("arrival")}, {_str("reason")},
             CASE WHEN json_type(v, '$.participants') IN ('BIGINT', 'UBIGINT') THEN (v->>'$.participants')::BIGINT END AS participants,
             {_str("ts")},
             row_number() OVER (PARTITION BY (v->>'$.id')::BIGINT ORDER BY t0 DESC, p DESC, o DESC) AS rn
      FROM d)
SELECT id, departure, arrival, reason, participants, ts FROM r WHERE rn = 1
"""


def stream_wide_put(
    spark: SparkSession, tables_dir: str, topic: str = "trip-updates", store: tuple[str, dict[str, str]] | None = None
) -> DataFrame:
    """The latest known fields of each trip as cells of a wide table:
    (row_key, family, qualifier, ts, value).

    A record changes only the fields it carries; the one with the greatest (timestamp,
    partition, offset) counts for each, so redelivered records and replays change nothing.
    ``store`` also puts the cells into a wide-column store, by format name and options.
    """
    base = new_work_path(spark, "stream_wide_put")
    records = _topic_stream(spark, tables_dir).where(F.col("topic") == F.lit(topic))
    writer = jobs.cell_writer(f"{base}/cells", f"{base}/quarantine", store)
    jobs.run_available(records, None, f"{base}/checkpoint", foreach_batch=writer)
    return jobs.current_cells(spark, f"{base}/cells")


STREAM_WIDE_PUT_SQL = """
WITH t AS (SELECT "timestamp" AS t0, "partition" AS p, "offset" AS o, try(decode(value)) AS v
           FROM topic_records WHERE topic = 'trip-updates'),
d AS (SELECT * FROM t WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
                            AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')),
k AS (SELECT *, unnest(json_keys(v)) AS qualifier FROM d),
f AS (SELECT *, json_extract(v, '$."' || qualifier || '"') AS j FROM k WHERE qualifier <> 'id'),
r AS (SELECT *, row_number() OVER (PARTITION BY v->>'$.id', qualifier ORDER BY t0 DESC, p DESC, o DESC) AS rn
      FROM f WHERE json_type(j) <> 'NULL')
SELECT v->>'$.id' AS row_key, 'B' AS family, qualifier, floor(epoch_us(t0) / 1000)::BIGINT AS ts,
       encode(CASE WHEN json_type(j) = 'VARCHAR' THEN j->>'$' ELSE j::VARCHAR END) AS value
FROM r WHERE rn = 1
"""


def stream_custom_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the broker log read through a custom offset-range feed, each address once:
    (topic, partition, offset, value, timestamp)."""
    base = new_work_path(spark, "feed")
    jobs.run_available(_topic_stream(spark, tables_dir), None, f"{base}/landed", foreach_batch=feed_appender(f"{base}/feed"))
    out, _ = _run(feed_stream(spark, f"{base}/feed"), "stream_custom_source")
    return out.select("topic", "partition", "offset", "value", "timestamp")


STREAM_CUSTOM_SOURCE_SQL = """
SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM topic_records
"""


def save_topic_documents(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The JSON objects among the broker records as documents of a store, one collection per
    topic, as read back: (collection, _id, body).

    ``store`` is the folder of the store. A failed task, a batch that comes again and a restart
    leave nothing twice, and readers see whole micro-batches only.
    """
    base = new_work_path(spark, "save_topic_documents")
    store = store or f"{base}/store"
    save_documents(json_documents(_topic_stream(spark, tables_dir)), f"{base}/checkpoint", store)
    return read_documents(spark, store)


SAVE_TOPIC_DOCUMENTS_SQL = """
WITH t AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, try(decode(value)) AS body FROM topic_records)
SELECT topic AS collection, p || '-' || o AS _id, body FROM t
WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
"""


def drained_and_resumed(
    records: DataFrame, interval: str = "500 milliseconds", while_finishing: Callable[[], None] = lambda: None
) -> DataFrame:
    """Copies a stream of broker records in two runs: (topic, partition, offset, timestamp, value, run).

    Run 1 takes a batch every ``interval``, is asked to stop after its first batch, and finishes
    what has arrived by then. Run 2 starts from the checkpoint and takes the rest.
    ``while_finishing`` is called once, when run 1 has settled what it still takes.
    """
    spark = records.sparkSession
    base = new_work_path(spark, "stream_drain")
    write = jobs.idempotent_batch_writer(f"{base}/out")
    waiting = [while_finishing]

    def copy(batch: DataFrame, batch_id: int, run: int) -> None:
        write(batch.select("topic", "partition", "offset", "timestamp", "value", F.lit(run).alias("run")), batch_id)

    def copy_last(batch: DataFrame, batch_id: int) -> None:
        while waiting:
            waiting.pop()()
        copy(batch, batch_id, 1)

    def available(foreach_batch: Callable[[DataFrame, int], None]) -> StreamingQuery:
        return jobs.run_available(records, None, f"{base}/checkpoint", foreach_batch=foreach_batch)

    query = jobs.start_every(records, None, f"{base}/checkpoint", interval, foreach_batch=lambda batch, n: copy(batch, n, 1))
    while query.isActive and not query.lastProgress and query.status["message"] != "Waiting for data to arrive":
        time.sleep(0.05)
    jobs.drain(query, lambda: available(copy_last))
    while waiting:  # nothing was left to finish
        waiting.pop()()
    available(lambda batch, n: copy(batch, n, 2))
    return read_batches(spark, f"{base}/out").select("topic", "partition", "offset", "timestamp", "value", "run")


def replay_by_day(spark: SparkSession, df: DataFrame, ts_col: str, base: str) -> DataFrame:
    """Feeds ``df`` into a stream one UTC day at a time, earliest first: each day is staged
    in a folder of its own and taken by one trigger. Returns the rows with their ``batch_id``.

    One query takes all days. Its source is a small file for each day, one a trigger, and the
    batch of that number reads the day's folder. The days are the folder names, so
    listing them reads no data; their number is bounded by the calendar.
    """
    prepared = f"{base}/prepared"
    df.withColumn("_day", F.date_format(F.col(ts_col), "yyyy-MM-dd")).write.mode("errorifexists").partitionBy(
        "_day"
    ).parquet(prepared)
    days = sorted(name.split("=", 1)[1] for name in child_names(spark, prepared) if name.startswith("_day="))
    if not days:
        return df.limit(0).withColumn("batch_id", F.lit(0).cast("bigint"))
    for n, day in enumerate(days):
        write_text(spark, f"{base}/days/{n}", day)
    writer, schema = jobs.idempotent_batch_writer(f"{base}/out"), df.schema

    def take_day(batch: DataFrame, batch_id: int) -> None:
        writer(batch.sparkSession.read.schema(schema).parquet(f"{prepared}/_day={days[batch_id]}"), batch_id)

    triggers = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{base}/days")
    jobs.run_available(triggers, None, f"{base}/checkpoint", foreach_batch=take_day)
    return read_batches(spark, f"{base}/out")


def stream_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index writes replayed into a stream one day per micro-batch:
    (write_id, index_name, doc_id, body, written_at, batch_id)."""
    base = new_work_path(spark, "stream_replay")
    writes = read_table(spark, tables_dir, "index_writes").select("write_id", "index_name", "doc_id", "body", "written_at")
    out = replay_by_day(spark, writes, "written_at", base)
    return out.select("write_id", "index_name", "doc_id", "body", "written_at", F.col("batch_id").cast("bigint"))


STREAM_REPLAY_SQL = """
SELECT write_id, index_name, doc_id, body, written_at,
       (dense_rank() OVER (ORDER BY CAST(timezone('UTC', written_at) AS DATE)) - 1)::BIGINT AS batch_id
FROM index_writes
"""


def stream_progress(spark: SparkSession, tables_dir: str, show_rows: int = 5) -> DataFrame:
    """Relays the broker records while printing each micro-batch's first rows, and reports
    per-batch progress figures: (batch_id, input_rows, rows_per_second, trigger_ms,
    observed_rows, value_bytes)."""
    base = new_work_path(spark, "stream_progress")
    observed = _topic_stream(spark, tables_dir).observe(
        "batch_metrics", F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("value_bytes")
    )
    writer = jobs.idempotent_batch_writer(f"{base}/out")

    def show_and_write(batch: DataFrame, batch_id: int) -> None:
        # the batch is used twice; keep it so the source is read once
        batch.persist()
        try:
            print(f"micro-batch {batch_id}")
            batch.select("topic", "partition", "offset", "timestamp").show(show_rows, truncate=40)
            writer(jobs.relay(batch), batch_id)
        finally:
            batch.unpersist()

    progress = jobs.BatchProgress()
    spark.streams.addListener(progress)
    try:
        query = jobs.run_available(observed, None, f"{base}/checkpoint", foreach_batch=show_and_write)
        return jobs.progress_table(spark, progress.of(query))
    finally:
        spark.streams.removeListener(progress)


# ---- windowed aggregations over any stream ---------------------------------------------
# Windows are emitted once the watermark closes them (append mode). To flush the last
# windows of a bounded input, a source can end with a record dated past every window.


def sliding_window_counts(records: DataFrame) -> DataFrame:
    """Records per topic in 20-minute windows sliding every 10 minutes over the broker
    timestamp, watermark 2 hours: (window_start, window_end, topic, records)."""
    counts = jobs.sliding_counts(records, "timestamp", "20 minutes", "10 minutes", ["topic"], "2 hours")
    out, _ = _run(counts, "stream_sliding_window")
    return out.select("window_start", "window_end", "topic", "records")


STREAM_SLIDING_WINDOW_SQL = """
WITH b AS (SELECT topic, floor(epoch_us("timestamp") / 600000000)::BIGINT AS slot FROM topic_records),
w AS (SELECT topic, slot - k AS s FROM b, (VALUES (0), (1)) AS ks(k))
SELECT timezone('UTC', make_timestamp(s * 600000000)) AS window_start,
       timezone('UTC', make_timestamp(s * 600000000 + 1200000000)) AS window_end,
       topic, count(*)::BIGINT AS records
FROM w GROUP BY s, topic
"""


def alerts_with_departures(alerts: DataFrame, trips: DataFrame) -> DataFrame:
    """Critical gate alerts with the trips leaving their airport within half an hour, from streams
    of two topics: (alert_partition, alert_offset, alert_time, airport, trip_partition,
    trip_offset, trip_time)."""
    out, _ = _run(jobs.departures_after_alerts(alerts, trips), "alert_departures")
    return out


ALERT_DEPARTURES_SQL = f"""
WITH t AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, "timestamp" AS t0, try(decode(value)) AS written FROM topic_records),
o AS (SELECT *, CASE WHEN json_valid(written) THEN written END AS v FROM t),
j AS MATERIALIZED (SELECT p, o, t0, topic, {_str("level")}, {_str("airport")}, {_str("departure")} FROM o WHERE json_type(v) = 'OBJECT'),
a AS (SELECT * FROM j WHERE topic = 'gate-alerts' AND level = 'crit' AND airport IS NOT NULL),
d AS (SELECT * FROM j WHERE topic = 'trip-updates' AND departure IS NOT NULL)
SELECT a.p AS alert_partition, a.o AS alert_offset, a.t0 AS alert_time, a.airport, d.p AS trip_partition, d.o AS trip_offset, d.t0 AS trip_time
FROM a LEFT JOIN d ON a.airport = d.departure AND d.t0 >= a.t0 AND d.t0 <= a.t0 + INTERVAL 30 MINUTES
"""


def sessions_by_key(records: DataFrame, fold: Fold = TOPIC_PATH) -> DataFrame:
    """Each key's records in sessions that end after half an hour of silence, folded by ``fold``,
    by default to the topics in their order: (key, session_start, session_end, records, path)."""
    spark = records.sparkSession
    name, rocksdb = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    before = spark.conf.get(name)
    spark.conf.set(name, rocksdb)
    try:
        out, _ = _run(sessions(records, fold), "key_sessions")
    finally:
        spark.conf.set(name, before)
    return out.withColumnRenamed("result", "path")


KEY_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT key, "timestamp" AS t, topic, "partition" AS p, "offset" AS o FROM topic_records WHERE key IS NOT NULL),
b AS (SELECT *, lag(t) OVER w AS before FROM r WINDOW w AS (PARTITION BY key ORDER BY t, topic, p, o)),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR epoch_us(t) - epoch_us(before) > 1800000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY key ORDER BY t, topic, p, o) AS session FROM b),
c AS (SELECT *, lag(topic) OVER (PARTITION BY key, session ORDER BY t, topic, p, o) AS topic_before FROM s)
SELECT key, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS records,
       list(topic ORDER BY t, topic, p, o) FILTER (topic IS DISTINCT FROM topic_before) AS path
FROM c GROUP BY key, session
"""


def word_counts_by_line_time(lines: DataFrame) -> DataFrame:
    """Whitespace tokens of log lines in 5-second windows sliding every second, by the
    time written at the start of each line: (window_start, window_end, word, count)."""
    base = new_work_path(lines.sparkSession, "stream_word_count")
    writer = jobs.idempotent_batch_writer(f"{base}/out")

    def count(batch: DataFrame, batch_id: int) -> None:
        # holds for this stream's own session; far quicker to write than 96-bit times
        batch.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        writer(jobs.windowed_word_count(batch, "5 seconds", "1 second"), batch_id)

    closed = jobs.lines_of_closed_windows(lines, "5 seconds", "1 second", "1 minute")
    jobs.run_available(closed, None, f"{base}/checkpoint", foreach_batch=count)
    return read_batches(lines.sparkSession, f"{base}/out").select("window_start", "window_end", "word", "count")


_WS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

STREAM_WORD_COUNT_SQL = f"""
WITH l AS (SELECT CASE WHEN regexp_full_match(substr(line, 1, 23), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}')
                       THEN try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S.%g') END AS t, line FROM log_lines),
tok AS (SELECT t, unnest(CASE WHEN line <> '' AND rtrim(line, {_WS}) = '' THEN []::VARCHAR[]
                              ELSE regexp_split_to_array(rtrim(line, {_WS}), '[ \\t\\n\\x0B\\f\\r]') END) AS word
        FROM l WHERE t IS NOT NULL),
w AS (SELECT floor(epoch_us(t) / 1000000)::BIGINT - k AS s, word FROM tok, (VALUES (0), (1), (2), (3), (4)) AS ks(k))
SELECT timezone('UTC', make_timestamp(s * 1000000)) AS window_start,
       timezone('UTC', make_timestamp((s + 5) * 1000000)) AS window_end,
       word, count(*)::BIGINT AS count
FROM w GROUP BY s, word
"""


def distinct_keys_by_hour(records: DataFrame) -> DataFrame:
    """Estimated distinct message keys per UTC hour of the broker timestamp:
    (window_start, window_end, distinct_keys)."""
    out, _ = _run(jobs.distinct_keys_per_window(records, "1 hour", "1 hour", 12), "approx_distinct_keys_per_window")
    return out.select("window_start", "window_end", "distinct_keys")
