"""Search-index and document-store operations on tables of JSON documents.

An index write is (write_id, index_name, doc_id, body). A write is valid when its body
is a JSON object. Writes with a doc_id replace the whole document with that id (no field
merging); writes without one append a new document under a generated id.

The latest write per id is a max over (write_id, body): a partial aggregate, so a
document written very many times costs one row per task before the shuffle.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions import json as J
from runnel.operators.runs import Runs


def with_object(df: DataFrame, body: str = "body", alias: str = "doc") -> DataFrame:
    """Adds ``alias``: the body as a VARIANT when it is a JSON object, else null."""
    return df.withColumn(alias, J.parse_object(F.col(body)))


def with_reject_reason(writes: DataFrame, require_id: bool = True) -> DataFrame:
    """Adds ``reason``, why a write is rejected: null id or body not a JSON object; null for a valid write."""
    no_id = F.col("doc_id").isNull() & F.lit(require_id)
    no_object = J.parse_object(F.col("body")).isNull()
    return writes.withColumn("reason", F.when(no_id, "null doc_id").when(no_object, "body is not a JSON object"))


def split_valid_writes(writes: DataFrame, require_id: bool = True) -> tuple[DataFrame, DataFrame]:
    """(valid, rejects); rejects carry their ``reason``."""
    checked = with_reject_reason(writes, require_id)
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def latest_by_id(valid: DataFrame, identity: list[str], order: str = "write_id") -> DataFrame:
    """For each identity, the write with the greatest ``order``: identity..., write_id, body."""
    latest = valid.groupBy(*identity).agg(F.max(F.struct(F.col(order).alias("o"), F.col("body"))).alias("w"))
    return latest.select(*identity, F.col("w.o").alias(order), F.col("w.body").alias("body"))


def upsert_state(writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(state, rejects): the last valid write per (index_name, doc_id), as
    (index_name, _id, write_id, body)."""
    valid, rejects = split_valid_writes(writes, require_id=True)
    return latest_documents(valid), rejects


def latest_documents(valid: DataFrame) -> DataFrame:
    """The last of the valid writes per (index_name, doc_id): (index_name, _id, write_id, body)."""
    state = latest_by_id(valid, ["index_name", "doc_id"]).withColumnRenamed("doc_id", "_id")
    return state.select("index_name", "_id", "write_id", "body")


def counted_writes(valid: DataFrame) -> DataFrame:
    """Valid writes as documents of one version each, for :func:`growing_index`."""
    return valid.select("index_name", F.col("doc_id").alias("_id"), F.lit(1).cast("long").alias("version"), "write_id", "body")


def growing_index(spark: SparkSession, folder: str, fan_in: int = 8) -> Runs:
    """An index that takes batches of :func:`counted_writes`. It holds the last write of every
    document and the number of its writes: (index_name, _id, version, write_id, body)."""

    def added_up(rows: DataFrame) -> DataFrame:
        last = F.max(F.struct("write_id", "body")).alias("last")
        return rows.groupBy("index_name", "_id").agg(F.sum("version").alias("version"), last).select("index_name", "_id", "version", "last.*")

    return Runs(spark, folder, "index_name string, _id string, version long, write_id long, body string", added_up, fan_in)


def generated_id(*parts: Column) -> Column:
    """A 32-hex-digit id from a hash of ``parts``; the same parts give the same id on
    every retry of a task."""
    return F.substring(F.sha2(F.concat_ws("\u0001", *[p.cast("string") for p in parts]), 256), 1, 32)


def new_send_id() -> str:
    """A fresh token for one send of documents: ids made with it differ from every
    earlier send's, while a retried task inside the send repeats its own ids."""
    return uuid.uuid4().hex


def index_state(writes: DataFrame) -> DataFrame:
    """Current documents of every index: the last valid write per doc_id, plus each valid
    write without doc_id as its own document: (index_name, _id, write_id, body)."""
    valid, _ = split_valid_writes(writes, require_id=False)
    keyed = latest_by_id(valid.where(F.col("doc_id").isNotNull()), ["index_name", "doc_id"]).withColumnRenamed(
        "doc_id", "_id"
    )
    unkeyed = valid.where(F.col("doc_id").isNull()).select(
        "index_name", generated_id(F.lit("auto"), F.col("write_id")).alias("_id"), "write_id", "body"
    )
    return keyed.select("index_name", "_id", "write_id", "body").unionByName(unkeyed)


def field_names(docs: DataFrame, body: str = "body") -> list[str]:
    """Every top-level field name found in the JSON object bodies, in code-point order.

    Only the distinct names reach the driver; their number is set by the documents'
    shape, not by how many documents there are.
    """
    keys = docs.select(F.explode(F.json_object_keys(F.col(body))).alias("k")).distinct()
    return sorted((r.k for r in keys.collect()), key=lambda k: k.encode("utf-8"))


def flatten_fields(docs: DataFrame, fields: list[str], body: str = "body") -> DataFrame:
    """One column per field: strings as written, other JSON values as their JSON text,
    missing fields and JSON null as null."""
    return docs.select(J.text_fields(body, fields).alias("doc")).select("doc.*") if fields else docs.select()


def route_template(template: str, field_value: Column) -> Column:
    """Index name from a template holding one ``{field}`` placeholder."""
    m = re.fullmatch(r"(.*)\{[^{}]+\}(.*)", template)
    if not m:
        raise ValueError("template must hold one {field} placeholder")
    return F.concat(F.lit(m.group(1)), field_value, F.lit(m.group(2)))


def template_field(template: str) -> str:
    m = re.search(r"\{([^{}]+)\}", template)
    if not m:
        raise ValueError("template must hold one {field} placeholder")
    return m.group(1)


def string_values(doc: Column) -> Column:
    """Array of every top-level string value of a VARIANT object."""
    as_map = F.try_variant_get(doc, "$", "map<string,variant>")
    vals = F.map_values(as_map)
    typed = F.transform(
        vals, lambda v: F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
    )
    return F.filter(typed, lambda s: s.isNotNull())


def holds_word(doc: Column, term: str) -> Column:
    """True when a top-level string value of ``doc`` holds ``term`` as a whole word, any case."""
    words = lambda s: F.transform(F.split(s, r"[^\p{L}\p{N}]+"), F.lower)  # lower case may add marks that are no letters
    wanted = F.lower(F.lit(term))
    return F.exists(string_values(doc), lambda s: F.array_contains(words(s), wanted)) & (wanted != "")
