"""Token counting over text lines.

Counting is one Catalyst plan: scan -> generate (explode tokens) -> partial aggregate ->
exchange on the token -> final aggregate. The partial aggregate combines each task's
counts before the shuffle, so a very frequent token costs one row per task, not one per
occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.functions.text import split_space, split_whitespace


def explode_tokens(df: DataFrame, text_col: str = "line", keep: list[str] | None = None, whitespace: bool = False) -> DataFrame:
    """One row per token of ``text_col`` (space split by default), with ``keep`` columns carried."""
    splitter = split_whitespace if whitespace else split_space
    cols: list[Column | str] = list(keep or [])
    return df.select(*cols, F.explode(splitter(text_col)).alias("word"))


def word_count(df: DataFrame, text_col: str = "line", by: list[str] | None = None) -> DataFrame:
    """Case-sensitive token frequencies, optionally per group ``by``: (``by``..., word, count)."""
    keys = list(by or [])
    tokens = explode_tokens(df, text_col, keep=keys)
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by token code point order: (rank, word, count).

    ``orderBy(...).limit(k)`` plans as a take-ordered step: each task keeps its own top k
    and only those reach the final merge, so no total sort of the vocabulary happens.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())).cast("int")
    )
    return ranked.select("rank", "word", "count")


def approx_distinct_tokens(df: DataFrame, text_col: str = "line", relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens: one row ``distinct_words``.

    Every task builds its own sketch and sketches are merged, so no token is shuffled;
    the result does not depend on row order or partitioning beyond the sketch error.
    """
    tokens = explode_tokens(df, text_col)
    return tokens.agg(F.approx_count_distinct("word", rsd=relative_sd).cast("bigint").alias("distinct_words"))
