"""A training corpus from raw documents: filter, deduplicate, decontaminate, mask and pack.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, in the columns
of ``docs``; the last returns the places of their tokens in training sequences. ``run`` stores
what a stage returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm import decontaminate, packing, pii, simhash, toxicity
from runnel.llm.columns import unused
from runnel.llm.queries import surrogate_key, tokenizer_path
from runnel.session import stored
from runnel.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with ``text``, where the documents have it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, learned from the table ``labels``."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    score = unused(docs, "toxicity")
    return toxicity.with_toxicity(docs, model, name=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.keep_one_per_component(docs, shingle=4, radius=4)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of the table ``benchmark``."""
    return _with_length(decontaminate.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"), window=10))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return _with_length(pii.with_surrogates(docs, surrogate_key()))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_path(), capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
