"""Structured Streaming transforms and runners.

Transforms take and return streaming DataFrames, so the same code runs on a file stream,
a broker subscription or a custom feed. Runners start a query with a checkpoint folder,
which holds source offsets and operator state: a stopped or failed query restarts where
its last committed batch ended, and sinks only see each batch once.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from runnel.fs import read_batches, read_committed, write_once
from runnel.functions import json as J
from runnel.functions.text import concat_suffix, split_whitespace

# ---- runners ---------------------------------------------------------------------------


def run_available(
    df: DataFrame,
    sink_path: str | None,
    checkpoint: str,
    fmt: str = "parquet",
    mode: str = "append",
    options: dict | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Processes everything available now, in as many micro-batches as the source asks
    for, then stops; raises if the query failed."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).options(**(options or {}))
        if sink_path is not None:
            writer = writer.option("path", sink_path)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def start_every(
    df: DataFrame,
    sink_path: str | None,
    checkpoint: str,
    interval: str = "500 milliseconds",
    fmt: str = "parquet",
    mode: str = "append",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Starts a query that runs a micro-batch every ``interval`` (batches with no new data
    are skipped) and returns it; stop it with :func:`drain`."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(processingTime=interval)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    writer = writer.format(fmt)
    return writer.start(sink_path) if sink_path is not None else writer.start()


def drain(query: StreamingQuery, finish: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Stops a running query when its present batch has ended, then finishes what has arrived.

    ``finish`` is a :func:`run_available` of the same stream on the same checkpoint. It settles
    at its start how far it reads, so draining ends even while records keep arriving; a later
    run on the checkpoint takes those.
    """
    latest = lambda: query.lastProgress and query.lastProgress["batchId"]
    present = latest()
    while query.isActive and query.status["isTriggerActive"] and latest() == present:
        time.sleep(0.02)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    query.stop()
    return finish()


def idempotent_batch_writer(out_path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that stores batch ``n`` under ``batch_id=n`` once: a retry of a
    batch that finished is skipped, and one that broke off is written anew. Read the result
    with :func:`runnel.fs.read_batches`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.sparkSession, lambda: batch, f"{out_path}/batch_id={batch_id}", fmt)

    return write


# ---- stateless transforms --------------------------------------------------------------


def relay(records: DataFrame, suffix: str = "_of_spark") -> DataFrame:
    """Each record to ``<topic><suffix>`` with ``<value><suffix>`` and no key; a null value
    stays null."""
    tail = F.encode(F.lit(suffix), "UTF-8")
    return records.select(
        concat_suffix("topic", suffix).alias("topic"),
        F.when(F.col("value").isNotNull(), F.concat(F.col("value"), tail)).alias("value"),
        F.lit(None).cast("binary").alias("key"),
    )


def late_records(records: DataFrame, threshold_seconds: int = 600, pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Records whose JSON ``ts`` (event time) lags the broker timestamp by more than the
    threshold: (topic, partition, offset, event_time, record_time, lag_seconds)."""
    doc = J.parse_object(F.try_validate_utf8(F.col("value").cast("string")))
    event = F.try_to_timestamp(J.string_field(doc, "ts"), F.lit(pattern))
    with_event = records.select("topic", "partition", "offset", event.alias("event_time"), F.col("timestamp").alias("record_time"))
    lag_us = F.unix_micros("record_time") - F.unix_micros("event_time")
    late = with_event.where(F.col("event_time").isNotNull() & (lag_us > F.lit(threshold_seconds * 1_000_000)))
    return late.withColumn("lag_seconds", F.floor(lag_us / F.lit(1_000_000)).cast("bigint"))


# ---- stateful transforms ---------------------------------------------------------------


def sliding_counts(
    records: DataFrame, ts: str, length: str, slide: str, by: list[str], watermark: str
) -> DataFrame:
    """Rows per window and group, windows ``[start, start + length)`` every ``slide``
    since the epoch; each window is emitted once the watermark closes it."""
    w = records.withWatermark(ts, watermark).groupBy(F.window(ts, length, slide).alias("w"), *by)
    counted = w.agg(F.count(F.lit(1)).alias("records"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *by, "records")


def line_time(line: str = "line", pattern: str = "yyyy-MM-dd HH:mm:ss.SSS"):
    """The time written in a line's first 23 characters, or null."""
    return F.try_to_timestamp(F.substring(F.col(line), 1, 23), F.lit(pattern))


def lines_of_closed_windows(lines: DataFrame, length: str = "5 seconds", slide: str = "1 second", watermark: str = "1 minute", together: int = 10) -> DataFrame:
    """Timed lines, given out once the watermark closes their sliding windows: (start, t, line, copies).

    ``together`` windows, the first of which begins at ``start``, close with the last of them. So
    the state holds a line once or twice, instead of every word of it once for each window.
    """
    size, step = _micros(length), _micros(slide)
    timed = lines.select(line_time().alias("t"), "line").where(F.col("t").isNotNull()).withWatermark("t", watermark)
    span = F.window("t", f"{size + (together - 1) * step} microseconds", f"{together * step} microseconds")
    kept = timed.groupBy(span.alias("span"), "line").agg(F.min("t").alias("t"), F.count(F.lit(1)).alias("copies"))
    return kept.select("span.start", "t", "line", "copies")


def windowed_word_count(closed: DataFrame, length: str = "5 seconds", slide: str = "1 second", together: int = 10) -> DataFrame:
    """Whitespace tokens counted per sliding window, in a batch of :func:`lines_of_closed_windows`
    with the same arguments: (window_start, window_end, word, count)."""
    size, step = _micros(length), _micros(slide)
    place = (F.unix_micros("t") - F.unix_micros("start")).alias("place")
    tokens = closed.select("start", place, "copies", F.explode(split_whitespace("line")).alias("word"))
    # a column for each window, so a word is grouped once and not once for each window
    inside = lambda i: (F.col("place") >= i * step) & (F.col("place") < i * step + size)
    counts = [F.sum(F.when(inside(i), F.col("copies"))).alias(f"n{i}") for i in range(together)]
    grouped = tokens.groupBy("start", "word").agg(*counts)
    counted = grouped.select("start", "word", F.posexplode(F.array(*[f"n{i}" for i in range(together)])).alias("i", "count")).where("count IS NOT NULL")
    at = lambda offset: F.timestamp_micros(F.unix_micros("start") + F.col("i") * F.lit(step) + F.lit(offset))
    return counted.select(at(0).alias("window_start"), at(size).alias("window_end"), "word", "count")


def _micros(duration: str) -> int:
    return pd.Timedelta(duration) // pd.Timedelta(microseconds=1)


def distinct_keys_per_window(records: DataFrame, length: str = "1 hour", watermark: str = "1 hour", lg_k: int = 12) -> DataFrame:
    """Estimated distinct non-null keys per tumbling window of the broker timestamp:
    (window_start, window_end, distinct_keys). Windows with no key are left out.

    Each window keeps a DataSketches HLL sketch of ``2**lg_k`` buckets as its state (a few
    KB, whatever the key count). Small windows stay in the sketch's exact list mode;
    large ones have about ``1.04 / sqrt(2**lg_k)`` relative standard error (1.6% at 12).
    """
    # the sketch skips empty strings, so every key gets a one-character prefix
    tagged = F.concat(F.lit("k"), F.col("key").cast("string"))
    keyed = records.select("timestamp", tagged.alias("k")).withWatermark("timestamp", watermark)
    counted = keyed.groupBy(F.window("timestamp", length).alias("w")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("k", lg_k)).alias("distinct_keys")
    )
    return counted.where(F.col("distinct_keys") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.col("distinct_keys").cast("bigint")
    )


def drop_redelivered(records: DataFrame, identity: list[str], ts: str = "timestamp", bound: str = "1 hour") -> DataFrame:
    """Keeps the first copy of each record identity; state for an identity is dropped once
    the watermark passes its time plus ``bound``."""
    return records.withWatermark(ts, bound).dropDuplicatesWithinWatermark(identity)


def departures_after_alerts(alerts: DataFrame, trips: DataFrame, within: str = "30 minutes", late: str = "1 hour") -> DataFrame:
    """Critical gate alerts with the trips that leave their airport up to ``within`` later, from
    two streams of broker records: (alert_partition, alert_offset, alert_time, airport,
    trip_partition, trip_offset, trip_time), the trip's columns null for an alert without trips.

    Records may be ``late`` by that much; after that, what can find no partner any more is
    forgotten. Time is cut into spans as long as ``within``. A trip is looked for by the alerts of
    its own span and of the one before, so an alert never meets the trips of other days.
    """

    def chosen(records: DataFrame, kind: str, field: str) -> DataFrame:
        once = drop_redelivered(records, ["topic", "partition", "offset"], bound=late)
        doc = J.parse_object(F.try_validate_utf8(F.col("value").cast("string")))
        level = J.string_field(F.col("doc"), "level").alias("level")
        found = once.select("partition", "offset", "timestamp", doc.alias("doc"))
        return found.select(
            F.col("partition").alias(f"{kind}_partition"), F.col("offset").alias(f"{kind}_offset"), F.col("timestamp").alias(f"{kind}_time"), J.string_field(F.col("doc"), field).alias(field), level
        ).where(F.col(field).isNotNull())

    span = lambda time: F.expr(f"unix_micros({time}) DIV (unix_micros(timestamp_seconds(0) + INTERVAL {within}))")
    critical = chosen(alerts, "alert", "airport").where("level = 'crit'").drop("level").withColumn("alert_span", span("alert_time"))
    leaving = chosen(trips, "trip", "departure").drop("level").withColumn("trip_span", F.explode(F.array(span("trip_time"), span("trip_time") - 1)))
    paired = F.expr(f"departure = airport AND trip_span = alert_span AND trip_time >= alert_time AND trip_time <= alert_time + INTERVAL {within}")
    return critical.join(leaving, paired, "left").drop("departure", "alert_span", "trip_span")


# ---- per-batch jobs --------------------------------------------------------------------


def tag_batch_time(batch: DataFrame) -> DataFrame:
    """A batch's (topic, partition, offset) rows tagged with the batch's processing time."""
    return batch.select("topic", "partition", "offset", F.current_timestamp().alias("batch_time"))


def upsert_deltas_writer(
    index_path: str, quarantine_path: str, parse: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for an id-keyed index kept as append-only deltas.

    ``parse`` turns a batch into (id, order..., fields...) rows or rows with a null id to
    quarantine. Each batch writes only its own winners per id under ``batch_id=n``; the
    index's current content is the winner per id over all deltas (see
    :func:`current_documents`). A replayed batch finds its folder committed and skips.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # the parsed batch feeds two writes; keep it so the batch is parsed once
        parsed = parse(batch).persist()
        try:
            unkeyed = parsed.where(F.col("id").isNull()).drop("id")
            write_once(spark, lambda: unkeyed, f"{quarantine_path}/batch_id={batch_id}")
            docs = parsed.where(F.col("id").isNotNull())
            winners = docs.groupBy("id").agg(F.max(F.struct("_order", "_doc")).alias("w")).select("id", "w._order", "w._doc")
            write_once(spark, lambda: winners, f"{index_path}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return write


def cell_writer(
    cells_path: str, quarantine_path: str, store: tuple[str, dict[str, str]] | None = None, family: str = "B"
) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that puts the fields of JSON objects into the cells of a wide table.

    The object's integer ``id`` is the row key; each other field that is not null is a cell.
    A batch adds its newest cell per row and field below ``cells_path`` (see
    :func:`current_cells`), and to ``store``, the (format, options) of a wide-column store,
    if given; putting a cell again changes nothing there. Other values are quarantined.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        text = F.try_validate_utf8(F.col("value").cast("string"))
        parsed = batch.withColumn("id", J.integer_field(J.parse_object(text), "id")).persist()
        try:
            write_once(spark, lambda: parsed.where("id IS NULL").drop("id"), f"{quarantine_path}/batch_id={batch_id}")
            order = F.struct("timestamp", "partition", "offset").alias("_order")
            fields = parsed.where("id IS NOT NULL").select(
                F.col("id").cast("string").alias("row_key"), order, F.explode(J.object_fields(text)).alias("qualifier", "value")
            )
            newest = _newest_cells(fields.where("qualifier <> 'id'"))
            write_once(spark, lambda: newest, f"{cells_path}/batch_id={batch_id}")
            if store:
                saved = read_committed(spark, f"{cells_path}/batch_id={batch_id}")
                _as_cells(saved, family).write.format(store[0]).options(**store[1]).mode("append").save()
        finally:
            parsed.unpersist()

    return write


def _newest_cells(fields: DataFrame) -> DataFrame:
    newest = fields.groupBy("row_key", "qualifier").agg(F.max(F.struct("_order", "value")).alias("cell"))
    return newest.select("row_key", "qualifier", "cell.*")


def _as_cells(newest: DataFrame, family: str) -> DataFrame:
    ts = F.unix_millis("_order.timestamp").alias("ts")
    return newest.select("row_key", F.lit(family).alias("family"), "qualifier", ts, "value")


def current_cells(spark: SparkSession, cells_path: str, family: str = "B") -> DataFrame:
    """The newest cell per row and field over every finished batch, in cell columns."""
    return _as_cells(_newest_cells(read_batches(spark, cells_path)), family)


def current_documents(spark: SparkSession, index_path: str) -> DataFrame:
    """The winner per id over every finished batch."""
    latest = read_batches(spark, index_path).groupBy("id").agg(F.max(F.struct("_order", "_doc")).alias("w"))
    return latest.select("id", "w._doc.*")


class BatchProgress(StreamingQueryListener):
    """Keeps the progress figures of every micro-batch of the queries it listens to.

    A query itself remembers only its latest batches. Add it with ``spark.streams.addListener``
    before the query starts.
    """

    def __init__(self) -> None:
        self.batches: dict[str, dict[int, dict]] = {}
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        self.batches.setdefault(str(event.runId), {})

    def onQueryProgress(self, event) -> None:
        found = json.loads(event.progress.json)
        self.batches.setdefault(str(event.progress.runId), {})[int(found["batchId"])] = found

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))

    def of(self, query: StreamingQuery, patience: float = 30.0) -> list[dict]:
        """The figures of an ended query, by batch, once its last event has arrived."""
        until = time.monotonic() + patience
        while str(query.runId) not in self.ended and time.monotonic() < until:
            time.sleep(0.05)
        return [found for _, found in sorted(self.batches.get(str(query.runId), {}).items())]


def progress_table(spark: SparkSession, batches: list[dict]) -> DataFrame:
    """A row of figures for each micro-batch that :class:`BatchProgress` kept."""
    rows = []
    for p in batches:
        observed = (p.get("observedMetrics") or {}).get("batch_metrics") or {}
        rows.append(
            (
                int(p["batchId"]),
                int(p["numInputRows"]),
                float(p.get("processedRowsPerSecond") or 0.0),
                int((p.get("durationMs") or {}).get("triggerExecution", 0)),
                int(observed.get("rows") or 0),
                int(observed.get("value_bytes") or 0),
            )
        )
    schema = "batch_id bigint, input_rows bigint, rows_per_second double, trigger_ms bigint, observed_rows bigint, value_bytes bigint"
    return spark.createDataFrame(rows, schema)

