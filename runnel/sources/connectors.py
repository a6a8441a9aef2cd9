"""Document-store and search-index connectors, by Spark format name and options.

The connector jars (MongoDB Spark connector, Elasticsearch for Spark) must be on the
cluster's classpath. Options are checked before any read or write starts, so a missing
URI or collection fails fast instead of after a session is half set up.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_STORE_FORMAT = "mongodb"
SEARCH_INDEX_FORMAT = "org.elasticsearch.spark.sql"


def _require(options: dict, keys: list[str]) -> None:
    missing = [k for k in keys if not options.get(k)]
    if missing:
        raise ValueError(f"missing connector options: {', '.join(missing)}")


def read_collection(
    spark: SparkSession, uri: str, database: str, collection: str, pipeline: list[dict] | None = None
) -> DataFrame:
    """A document-store collection with an inferred schema; ``pipeline`` (for example a
    ``$match`` stage) runs inside the store, so only matching documents are read."""
    opts = {"connection.uri": uri, "database": database, "collection": collection}
    _require(opts, list(opts))
    reader = spark.read.format(DOCUMENT_STORE_FORMAT).options(**opts)
    if pipeline:
        reader = reader.option("aggregation.pipeline", json.dumps(pipeline))
    return reader.load()


def write_collection(df: DataFrame, uri: str, database: str, collection: str) -> None:
    """Appends rows to a document-store collection as documents."""
    opts = {"connection.uri": uri, "database": database, "collection": collection}
    _require(opts, list(opts))
    df.write.format(DOCUMENT_STORE_FORMAT).mode("append").options(**opts).save()


def read_index(spark: SparkSession, nodes: str, index: str, query: str | None = None) -> DataFrame:
    """A search index as a table: one column per field seen in its mapping, absent
    fields null; ``query`` is pushed to the index."""
    opts = {"es.nodes": nodes, "es.resource": index}
    _require(opts, list(opts))
    reader = spark.read.format(SEARCH_INDEX_FORMAT).options(**opts).option("es.read.metadata", "true")
    if query:
        reader = reader.option("es.query", query)
    return reader.load()


def write_index(df: DataFrame, nodes: str, index: str, id_field: str | None = None) -> None:
    """Indexes rows as documents. With ``id_field`` a document with the same id is
    replaced whole; without it every row becomes a new document. ``index`` may hold a
    ``{field}`` pattern to route each row to an index named by its value."""
    opts = {"es.nodes": nodes, "es.resource": index}
    _require(opts, list(opts))
    writer = df.write.format(SEARCH_INDEX_FORMAT).mode("append").options(**opts)
    if id_field:
        writer = writer.option("es.mapping.id", id_field).option("es.write.operation", "index")
    writer.save()
