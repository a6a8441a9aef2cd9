"""Bounded samples of labelled documents for training."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; splits documents into folds."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int, balanced: bool = False) -> pd.DataFrame:
    """At most ``rows`` labelled texts as a local table (text, label).

    The documents are those of the smallest id hashes among the labelled ones; if ``balanced``,
    each label gives its first, then its second, and so on. Of a long text
    the first ``max_chars`` characters are learned from, so the sample holds
    ``rows * max_chars`` characters at most. Null texts, null labels and null ids are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias(label))
        .withColumn("turn", F.lit(0))
    )
    order = F.xxhash64("doc_id"), F.col("doc_id")
    if balanced:  # each task sorts out all but the first ``rows`` of a label before the shuffle
        chosen = chosen.withColumn("turn", F.row_number().over(Window.partitionBy(label).orderBy(*order))).where(F.col("turn") <= rows)
    chosen = chosen.orderBy("turn", *order).limit(rows).drop("turn")
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.substring("text", 1, max_chars).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", F.col(label).alias("label")).limit(rows).toPandas()
