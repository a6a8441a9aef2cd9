"""Jobs over a document-store export (table ``member_docs``: oid, collection, body).

Collections ``users`` (name, age, email, roles, address, created) and ``roles`` (code,
title, perms). A document exported twice appears as identical rows with one oid.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions import json as J
from runnel.operators import relational as rel
from runnel.session import new_work_path, stored_apart
from runnel.sources.tables import read_table, scan_json

_VALID = "json_valid(body) AND json_type(body) = 'OBJECT'"
_USERS_SQL = f"SELECT DISTINCT oid, body FROM member_docs WHERE collection = 'users' AND {_VALID}"


def _member_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member_docs")


def collection_objects(docs: DataFrame, collection: str) -> DataFrame:
    """One row per oid of ``collection`` whose body is a JSON object: (oid, body, doc)."""
    chosen = docs.where(F.col("collection") == F.lit(collection)).select("oid", "body").dropDuplicates(["oid"])
    return chosen.withColumn("doc", J.parse_object(F.col("body"))).where(F.col("doc").isNotNull())


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export without duplicate documents: one row per distinct (oid, collection, body)."""
    return _member_docs(spark, tables_dir).select("oid", "collection", "body").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT oid, collection, body FROM member_docs"


def whole_collection(docs: DataFrame, collection: str) -> DataFrame:
    """The documents of ``collection`` as one table with a column for each field found in any.

    The type of a column is the one that all documents share. Where they differ the column, or the
    field inside it, is a VARIANT that holds each value as it is.
    """
    objects = collection_objects(docs, collection).select("oid", "doc")
    merged = objects.agg(F.expr("schema_of_variant_agg(doc)")).first()[0]
    if not merged.startswith("OBJECT<"):
        return objects.select("oid")
    return objects.select("oid", F.expr(f"variant_get(doc, '$', '{_as_struct(merged)}')").alias("_doc")).select("oid", "_doc.*")


def _as_struct(schema: str) -> str:
    """A merged VARIANT schema as the SQL type to read it by. A field that is null everywhere is text."""
    named = re.sub(r"`(?:[^`]|``)*`|OBJECT<>|OBJECT<|VOID", lambda m: {"OBJECT<": "STRUCT<", "OBJECT<>": "VARIANT", "VOID": "STRING"}.get(m[0], m[0]), schema)
    return named.replace("\\", "\\\\").replace("'", "\\'")


def document_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field path of each collection with the types of its values and the number of
    documents that have such a value: (collection, path, type, documents).

    A path joins field names by dots, with [] for an element of a list; numbers written without
    fraction or exponent are of type integer. Bodies that are no JSON object are left out.
    """
    docs = _member_docs(spark, tables_dir).select("oid", "collection", "body").dropDuplicates(["oid"])
    found = docs.select("collection", F.explode(J.object_paths("body")).alias("at")).select("collection", "at.*")
    return found.groupBy("collection", "path", "type").agg(F.count("*").alias("documents"))


DOCUMENT_SHAPE_SQL = f"""
WITH RECURSIVE d AS MATERIALIZED (SELECT DISTINCT oid, collection, CASE WHEN json_valid(body) THEN body::JSON END AS v FROM member_docs),
t(oid, collection, path, v) AS (
  SELECT oid, collection, '', v FROM d WHERE json_type(v) = 'OBJECT'
  UNION ALL
  SELECT oid, collection, CASE WHEN kind = 'ARRAY' THEN path || '[]' WHEN path = '' THEN part.key ELSE path || '.' || part.key END, part.value
  FROM (SELECT oid, collection, path, json_type(v) AS kind, unnest(CASE json_type(v)
          WHEN 'OBJECT' THEN list_transform(json_keys(v), lambda k: {{'key': k, 'value': json_extract(v, '$."' || k || '"')}})
          WHEN 'ARRAY' THEN list_transform(json_extract(v, '$[*]'), lambda e: {{'key': '', 'value': e}}) ELSE [] END) AS part FROM t))
SELECT collection, path,
       CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                         WHEN 'NULL' THEN 'null' WHEN 'DOUBLE' THEN 'double' ELSE 'integer' END AS type,
       count(DISTINCT oid)::BIGINT AS documents
FROM t WHERE path <> '' GROUP BY ALL
"""


def validate_export_options(options: dict) -> None:
    """Checks source and target options before anything is read."""
    for key in ("collection", "field", "value", "target"):
        if not isinstance(options.get(key), str) or not options[key]:
            raise ValueError(f"export option {key!r} must be a non-empty string")
    if options.get("source") and options["source"].rstrip("/") == options["target"].rstrip("/"):
        raise ValueError("export target must differ from its source")


def export_matching(spark: SparkSession, docs: DataFrame, options: dict) -> DataFrame:
    """Appends documents of a collection whose top-level string ``field`` equals ``value``
    exactly to a Parquet folder; bodies that are not JSON objects are quarantined.
    Returns the target read back once the write has committed: (oid, <field>, body)."""
    validate_export_options(options)
    field, value, target = options["field"], options["value"], options["target"]
    chosen = docs.where(F.col("collection") == F.lit(options["collection"])).select("oid", "body")
    parsed = chosen.withColumn("doc", J.parse_object(F.col("body")))
    found = parsed.select("oid", J.string_field(F.col("doc"), field).alias(field), "body", F.col("doc").isNotNull().alias("is_object"))
    wanted = found.where(~F.col("is_object") | (F.col(field) == F.lit(value)))
    matched, others = stored_apart(wanted, F.col("is_object"), "export_matching")
    others.select("oid", "body").write.mode("append").parquet(f"{target}/_quarantine")
    matched.drop("is_object").dropDuplicates(["oid"]).write.mode("append").parquet(f"{target}/documents")
    return spark.read.parquet(f"{target}/documents")


def export_member_docs(spark: SparkSession, tables_dir: str, name: str = "ORLA", target: str | None = None) -> DataFrame:
    """User documents whose name equals ``name`` exactly, exported to Parquet: (oid, name, body)."""
    options = {
        "collection": "users",
        "field": "name",
        "value": name,
        "target": target or new_work_path(spark, "export_member_docs"),
        "source": tables_dir,
    }
    validate_export_options(options)
    return export_matching(spark, _member_docs(spark, tables_dir), options).select("oid", "name", "body")


EXPORT_MEMBER_DOCS_SQL = f"""
SELECT DISTINCT oid, body->>'$.name' AS name, body FROM member_docs
WHERE collection = 'users' AND {_VALID} AND json_type(body, '$.name') = 'VARCHAR' AND body->>'$.name' = 'ORLA'
"""


def member_role_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user document, the titles of the roles it names, sorted: (oid, role_titles).

    Role documents are few next to users; they are broadcast only after a row count
    check, otherwise the join shuffles (and adaptive execution splits a hot role code).
    """
    docs = _member_docs(spark, tables_dir)
    users = collection_objects(docs, "users")
    roles = collection_objects(docs, "roles").select(
        J.string_field(F.col("doc"), "code").alias("code"), J.string_field(F.col("doc"), "title").alias("title")
    ).where(F.col("code").isNotNull() & F.col("title").isNotNull())
    # one row per listed code, or one row with a null code for a user listing none; users
    # stay partitioned by oid from their de-duplication, so the final grouping adds no shuffle
    listed = users.select("oid", F.explode_outer(J.string_array_field(F.col("doc"), "roles")).alias("code"))
    matched = listed.join(roles, "code", "left")
    return matched.groupBy("oid").agg(F.array_sort(F.collect_list("title")).alias("role_titles"))


MEMBER_ROLE_NAMES_SQL = f"""
WITH u AS ({_USERS_SQL}),
r AS (SELECT body->>'$.code' AS code, body->>'$.title' AS title
      FROM (SELECT DISTINCT oid, body FROM member_docs WHERE collection = 'roles' AND {_VALID})
      WHERE json_type(body, '$.code') = 'VARCHAR' AND json_type(body, '$.title') = 'VARCHAR'),
ur AS (SELECT oid, e->>'$' AS code
       FROM (SELECT oid, unnest(json_extract(body, '$.roles[*]')) AS e FROM u
             WHERE json_type(body, '$.roles') = 'ARRAY')
       WHERE json_type(e) = 'VARCHAR'),
t AS (SELECT ur.oid, list(r.title ORDER BY r.title) AS titles FROM ur JOIN r ON ur.code = r.code GROUP BY ur.oid)
SELECT u.oid, coalesce(t.titles, []::VARCHAR[]) AS role_titles FROM u LEFT JOIN t ON u.oid = t.oid
"""


def parse_timestamp(spark: SparkSession, tables_dir: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Users' creation time read with ``pattern`` as UTC; other forms give null: (oid, created)."""
    users = collection_objects(_member_docs(spark, tables_dir), "users")
    created = J.string_field(F.col("doc"), "created")
    return users.select("oid", F.try_to_timestamp(created, F.lit(pattern)).alias("created"))


PARSE_TIMESTAMP_SQL = f"""
SELECT oid, CASE WHEN json_type(body, '$.created') = 'VARCHAR'
                 THEN timezone('UTC', try_strptime(body->>'$.created', '%Y-%m-%d %H:%M:%S')) END AS created
FROM ({_USERS_SQL})
"""


def intersect_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names present both among database accounts and among user documents: (name)."""
    accounts = read_table(spark, tables_dir, "db_accounts").select("name")
    users = _member_docs(spark, tables_dir).where(F.col("collection") == "users")
    names = users.select(J.string_field(J.parse_object(F.col("body")), "name").alias("name"))
    return rel.intersect_values(accounts, names)


INTERSECT_ROWS_SQL = f"""
SELECT name FROM db_accounts WHERE name IS NOT NULL
INTERSECT
SELECT body->>'$.name' AS name FROM member_docs
WHERE collection = 'users' AND {_VALID} AND json_type(body, '$.name') = 'VARCHAR'
"""


def scan_json_documents(spark: SparkSession, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """JSON-lines documents with a schema inferred over all of them; fields matching
    ``timestamp_format`` everywhere are read as timestamps."""
    return scan_json(spark, path, timestamp_format).select("*")
