"""A message broker as a source and sink (Spark's Kafka connector).

The connector jar must be on the cluster's classpath. Records have the broker columns
key, value (binary), topic, partition, offset, timestamp, timestampType, so every job
that works on landed ``topic_records`` works on a live subscription unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def subscribe(spark: SparkSession, servers: str, topics: list[str], options: dict | None = None) -> DataFrame:
    """A stream of the topics, from the earliest offset when the query has no checkpoint.

    Offsets live in the query's checkpoint and advance only after a batch is written, so
    a restarted query resumes where its last written batch ended.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    return reader.options(**(options or {})).load()


def publish_stream(df: DataFrame, servers: str, checkpoint: str, options: dict | None = None):
    """Starts a query writing (topic, key, value) rows to the broker; a send error fails
    the batch, which is retried from its checkpointed offsets."""
    writer = (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
        .options(**(options or {}))
    )
    return writer.start()
