"""Jobs over writes sent to a search index (table ``index_writes``).

Indexes: ``trips``, ``airports``, ``metrics`` and ``media``. Each job derives the index's
current documents from the write log with DataFrame operations; outputs are written to
new folders below the shared work folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.fs import child_names
from runnel.functions import json as J
from runnel.operators import documents as docs
from runnel.session import ensure_checkpoint_dir, new_work_path, stored, stored_apart
from runnel.sinks import files
from runnel.sources.tables import read_table

# DuckDB: a write is valid when its body is a JSON object.
_VALID = "json_valid(body) AND json_type(body) = 'OBJECT'"
_UPSERT_STATE_SQL = f"""
SELECT index_name, doc_id AS _id, write_id, body FROM (
  SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY write_id DESC) AS rn
  FROM index_writes WHERE doc_id IS NOT NULL AND {_VALID}) WHERE rn = 1
"""


def _writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index writes in the order of the table."""
    return read_table(spark, tables_dir, "index_writes")


def _index_folder(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").partitionBy("index_name").parquet(path)


def _read_index_folder(spark: SparkSession, path: str) -> DataFrame:
    """Documents in folders by index; an index named like a number stays text."""
    return spark.read.schema("index_name string, _id string, write_id bigint, body string").parquet(path)


def doc_upsert(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The final content of every index after applying all writes, keyed by (index, id):
    (index_name, _id, write_id, body). Invalid writes go to a reject table."""
    out_path = out_path or new_work_path(spark, "doc_upsert")
    checked = docs.with_reject_reason(_writes(spark, tables_dir))
    valid, rejects = stored_apart(checked, F.col("reason").isNull(), "doc_upsert_checked")
    rejects.write.mode("errorifexists").parquet(f"{out_path}/rejects")
    _index_folder(docs.latest_documents(valid), f"{out_path}/state")
    return _read_index_folder(spark, f"{out_path}/state").select("index_name", "_id", "write_id", "body")


DOC_UPSERT_SQL = _UPSERT_STATE_SQL


def doc_append(spark: SparkSession, tables_dir: str, out_path: str | None = None, send_id: str | None = None) -> DataFrame:
    """Indexes every valid id-less write as a new document under a generated id and
    appends it: (write_id, index_name, _id, body). Each send gets fresh ids."""
    out_path = out_path or new_work_path(spark, "doc_append")
    send_id = send_id or docs.new_send_id()
    w = _writes(spark, tables_dir).where(F.col("doc_id").isNull())
    valid, _ = docs.split_valid_writes(w, require_id=False)
    appended = valid.select(
        "write_id", "index_name", docs.generated_id(F.lit(send_id), F.col("write_id")).alias("_id"), "body"
    )
    appended.write.mode("append").partitionBy("index_name").parquet(out_path)
    return _read_index_folder(spark, out_path).select("write_id", "index_name", "_id", "body")


def doc_route(
    spark: SparkSession, tables_dir: str, template: str = "spark-collection-{media_type}", out_path: str | None = None
) -> DataFrame:
    """Routes each media document to the index named by ``template`` with its field value
    as written; writes without a string value are quarantined: (write_id, target_index, body)."""
    out_path = out_path or new_work_path(spark, "doc_route")
    field = docs.template_field(template)
    media = docs.with_object(_writes(spark, tables_dir).where(F.col("index_name") == "media"))
    target = docs.route_template(template, J.string_field(F.col("doc"), field))  # null without a string value
    media = media.where(F.col("doc").isNotNull()).select("write_id", target.alias("target_index"), "body")
    routed, quarantined = stored_apart(media, F.col("target_index").isNotNull(), "doc_route_checked")
    quarantined.select("write_id", "body").write.mode("errorifexists").parquet(f"{out_path}/quarantine")
    routed.write.mode("errorifexists").partitionBy("target_index").parquet(f"{out_path}/indexes")
    return routed


DOC_ROUTE_SQL = f"""
SELECT write_id, 'spark-collection-' || (body->>'$.media_type') AS target_index, body
FROM index_writes
WHERE index_name = 'media' AND {_VALID} AND json_type(body, '$.media_type') = 'VARCHAR'
"""

MEDIA_FIELDS = ["Title", "media_type", "title", "year"]


def export_index_csv(
    spark: SparkSession, tables_dir: str, index: str = "media", fields: list[str] | None = None, out_path: str | None = None
) -> DataFrame:
    """Flattens the current documents of one index into headerless CSV, one column per
    field name in code-point order, and returns the CSV read back.

    Fields whose names differ only by case, like Title and title, are different columns. Only a
    case-sensitive session can store such a table and read it again, so ``spark`` is made one then.
    """
    fields = sorted(fields or MEDIA_FIELDS)
    if len({name.lower() for name in fields}) < len(fields):
        spark.conf.set("spark.sql.caseSensitive", "true")
    out_path = out_path or new_work_path(spark, "export_index_csv")
    current = docs.index_state(_writes(spark, tables_dir)).where(F.col("index_name") == F.lit(index))
    flat = docs.flatten_fields(current, fields)
    files.write_csv_append(flat, out_path)
    schema = ", ".join(f"f{i} string" for i in range(len(fields)))
    return files.read_csv(spark, out_path, schema).toDF(*fields)


def _text_field_sql(f: str) -> str:
    return (
        f"CASE WHEN json_type(body, '$.{f}') = 'VARCHAR' THEN body->>'$.{f}' "
        f"WHEN json_type(body, '$.{f}') = 'NULL' THEN NULL "
        f"ELSE CAST(json_extract(body, '$.{f}') AS VARCHAR) END AS \"{f}\""
    )


EXPORT_INDEX_CSV_SQL = f"""
WITH v AS (SELECT * FROM index_writes WHERE index_name = 'media' AND {_VALID}),
cur AS (
  SELECT body FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY write_id DESC) AS rn
                    FROM v WHERE doc_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT body FROM v WHERE doc_id IS NULL)
SELECT {", ".join(_text_field_sql(f) for f in MEDIA_FIELDS)} FROM cur
"""


def scan_index_json(spark: SparkSession, tables_dir: str, index: str = "trips") -> DataFrame:
    """One index's current documents as (_id, json); an index without valid writes reads
    as an empty table with the same columns."""
    current = docs.index_state(_writes(spark, tables_dir)).where(F.col("index_name") == F.lit(index))
    return current.select("_id", F.col("body").alias("json"))


def scan_index_table(spark: SparkSession, tables_dir: str, index: str = "airports") -> DataFrame:
    """One index's current documents as a table: ``_id`` plus one column per field name
    found in any of them, in code-point order; a field a document lacks is null. Strings
    keep their text, other values their JSON text."""
    current = docs.index_state(_writes(spark, tables_dir)).where(F.col("index_name") == F.lit(index))
    # the documents are read twice (field names, then values): save them once
    ensure_checkpoint_dir(spark)
    current = current.select("_id", "body").checkpoint()
    fields = [name for name in docs.field_names(current) if name != "_id"]  # the document's own id is the column
    flat = current.select("_id", J.text_fields("body", fields).alias("doc")) if fields else current.select("_id")
    return flat.select("_id", *[F.col(f"doc.f{i}").alias(name) for i, name in enumerate(fields)])


def filter_term(spark: SparkSession, tables_dir: str, term: str = "t000-0000001") -> DataFrame:
    """Current documents whose id equals ``term`` exactly: (index_name, _id, body)."""
    state, _ = docs.upsert_state(_writes(spark, tables_dir))
    return state.where(F.col("_id") == F.lit(term)).select("index_name", "_id", "body")


FILTER_TERM_SQL = f"SELECT index_name, _id, body FROM ({_UPSERT_STATE_SQL}) WHERE _id = 't000-0000001'"


def filter_text(spark: SparkSession, tables_dir: str, term: str = "field") -> DataFrame:
    """Current documents holding ``term`` as a whole word in a top-level string value,
    ignoring case: (index_name, _id, body)."""
    state, _ = docs.upsert_state(_writes(spark, tables_dir))
    parsed = docs.with_object(state)
    return parsed.where(docs.holds_word(F.col("doc"), term)).select("index_name", "_id", "body")


def write_kv_text(spark: SparkSession, tables_dir: str, index: str = "metrics", out_path: str | None = None) -> DataFrame:
    """Current documents of one index written as ``_id<TAB>body`` text lines; the lines
    read back: (line)."""
    out_path = out_path or new_work_path(spark, "write_kv_text")
    state, _ = docs.upsert_state(_writes(spark, tables_dir))
    files.write_kv_text(state.where(F.col("index_name") == F.lit(index)), "_id", "body", out_path)
    return spark.read.option("lineSep", "\n").text(out_path).withColumnRenamed("value", "line")


WRITE_KV_TEXT_SQL = f"SELECT _id || chr(9) || body AS line FROM ({_UPSERT_STATE_SQL}) WHERE index_name = 'metrics'"

# Layout of the 64-bit ids: milliseconds since this epoch in the high bits, then 5 bits
# of datacenter, 5 bits of worker and a 12-bit sequence.
ID_EPOCH_MS = 1557825652094
DATACENTER_BITS = 5
WORKER_BITS = 5
SEQUENCE_BITS = 12


def stamp_ids(df: DataFrame, ts_col: str, key_col: str, datacenter: int = 1) -> DataFrame:
    """Adds ``id``: a unique, time-ordered 64-bit id that is the same on every rerun.

    ms comes from ``ts_col``, the worker from ``key_col`` mod 32, and the sequence is the
    rank by key among rows sharing (ms, worker). The job fails on a sequence past 4095, a
    time before the epoch, or a datacenter outside 0..31.
    """
    max_dc = (1 << DATACENTER_BITS) - 1
    if not 0 <= datacenter <= max_dc:
        raise ValueError(f"datacenter must be within 0..{max_dc}")
    ms = F.unix_millis(F.col(ts_col))
    worker = F.pmod(F.col(key_col), F.lit(1 << WORKER_BITS))
    base = df.withColumn("_ms", ms).withColumn("_worker", worker)
    w = Window.partitionBy("_ms", "_worker").orderBy(F.col(key_col))
    seq = F.row_number().over(w) - 1
    ranked = base.withColumn("_seq", seq)
    too_many = F.col("_seq") > F.lit((1 << SEQUENCE_BITS) - 1)
    too_early = F.col("_ms") < F.lit(ID_EPOCH_MS)
    ident = (
        F.shiftleft(F.col("_ms") - F.lit(ID_EPOCH_MS), DATACENTER_BITS + WORKER_BITS + SEQUENCE_BITS)
        .bitwiseOR(F.shiftleft(F.lit(datacenter).cast("bigint"), WORKER_BITS + SEQUENCE_BITS))
        .bitwiseOR(F.shiftleft(F.col("_worker").cast("bigint"), SEQUENCE_BITS))
        .bitwiseOR(F.col("_seq").cast("bigint"))
    )
    checked = (
        F.when(too_many, F.raise_error(F.lit("id sequence exhausted: more than 4096 rows share one ms and worker")))
        .when(too_early, F.raise_error(F.lit("timestamp precedes the id epoch")))
        .otherwise(ident)
    )
    return ranked.withColumn("id", checked.cast("bigint")).drop("_ms", "_worker", "_seq")


def assign_ids(spark: SparkSession, tables_dir: str, datacenter: int = 1) -> DataFrame:
    """Every index write with its 64-bit id: (write_id, id)."""
    return stamp_ids(_writes(spark, tables_dir).select("write_id", "written_at"), "written_at", "write_id", datacenter).select(
        "write_id", "id"
    )


ASSIGN_IDS_SQL = f"""
WITH b AS (SELECT write_id, epoch_us(written_at) // 1000 AS ms, ((write_id % 32) + 32) % 32 AS worker FROM index_writes)
SELECT write_id,
       ((ms - {ID_EPOCH_MS}) << 22) | (1 << 17) | (worker << 12)
       | (row_number() OVER (PARTITION BY ms, worker ORDER BY write_id) - 1) AS id
FROM b
"""


def trip_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per route, with the names that the airport documents give both ends:
    (departure, arrival, departure_name, arrival_name, trips).

    A field of an airport document is a code with its name; the latest document that names a
    code counts. A missing or non-text end of a trip is null.
    """
    writes = _writes(spark, tables_dir).where(F.col("index_name").isin("trips", "airports"))
    current = docs.with_object(stored(docs.index_state(writes), "trip_routes"))
    ends = [J.string_field(F.col("doc"), end).alias(end) for end in ("departure", "arrival")]
    routes = current.where(F.col("index_name") == "trips").select(*ends).groupBy("departure", "arrival").agg(F.count("*").alias("trips"))
    fields = current.where(F.col("index_name") == "airports").select(
        "write_id", F.explode(F.try_variant_get("doc", "$", "map<string,variant>")).alias("code", "name")
    )
    named = fields.where(F.schema_of_variant("name") == "STRING").select("write_id", "code", F.try_variant_get("name", "$", "string").alias("name"))
    names = named.groupBy("code").agg(F.max(F.struct("write_id", "name")).alias("latest")).select("code", "latest.name")
    for end in ("departure", "arrival"):
        routes = routes.join(names.select(F.col("code").alias(end), F.col("name").alias(f"{end}_name")), end, "left")
    return routes.select("departure", "arrival", "departure_name", "arrival_name", "trips")


TRIP_ROUTES_SQL = f"""
WITH v AS (SELECT * FROM index_writes WHERE {_VALID}),
cur AS (
  SELECT index_name, write_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY write_id DESC) AS rn FROM v WHERE doc_id IS NOT NULL)
  WHERE rn = 1
  UNION ALL SELECT index_name, write_id, body FROM v WHERE doc_id IS NULL),
trips AS (
  SELECT CASE WHEN json_type(body, '$.departure') = 'VARCHAR' THEN body->>'$.departure' END AS departure,
         CASE WHEN json_type(body, '$.arrival') = 'VARCHAR' THEN body->>'$.arrival' END AS arrival
  FROM cur WHERE index_name = 'trips'),
fields AS (SELECT write_id, body, unnest(json_keys(body)) AS code FROM cur WHERE index_name = 'airports'),
names AS (
  SELECT code, arg_max(json_extract_string(body, '$."' || code || '"'), write_id) AS name
  FROM fields WHERE json_type(json_extract(body, '$."' || code || '"')) = 'VARCHAR' GROUP BY code)
SELECT departure, arrival, d.name AS departure_name, a.name AS arrival_name, count(*)::BIGINT AS trips
FROM trips LEFT JOIN names d ON d.code = departure LEFT JOIN names a ON a.code = arrival
GROUP BY ALL
"""


def maintain_index(spark: SparkSession, tables_dir: str, fan_in: int = 8) -> DataFrame:
    """An index that took a batch of writes every day, with a version number for each document:
    (index_name, _id, version, write_id, body).

    The writes are split by UTC day in one pass; each day is then a batch of its own, earliest
    first. ``fan_in`` batches at a time are merged, so that the index stays quick to read.
    """
    base = new_work_path(spark, "maintain_index")
    day = F.date_format("written_at", "yyyy-MM-dd").alias("day")
    writes = _writes(spark, tables_dir).select("write_id", "index_name", "doc_id", "body", day)
    writes.write.partitionBy("day").parquet(f"{base}/days")
    schema = "write_id long, index_name string, doc_id string, body string"
    index = docs.growing_index(spark, f"{base}/index", fan_in)
    for name in sorted(name for name in child_names(spark, f"{base}/days") if name.startswith("day=")):
        valid, _ = docs.split_valid_writes(spark.read.schema(schema).parquet(f"{base}/days/{name}"))
        index.apply(name, lambda: docs.counted_writes(valid))
    return index.read()


MAINTAIN_INDEX_SQL = f"""
SELECT index_name, doc_id AS _id, count(*)::BIGINT AS version, max(write_id) AS write_id, arg_max(body, write_id) AS body
FROM index_writes WHERE doc_id IS NOT NULL AND {_VALID} GROUP BY index_name, doc_id
"""
