"""Running a user's own code on rows, partitions and groups.

Everything crosses into Python in Arrow batches (pandas UDFs, ``mapInPandas``,
Arrow-backed UDTFs, ``applyInPandas``), never one row at a time through pickling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def scalar(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """A user's vectorised per-value mapping or predicate as a column function."""
    return F.pandas_udf(fn, return_type)


def per_partition(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Applies ``fn`` once to every partition, as an iterator over its rows in batches, so
    state can run through a partition of any size."""
    return df.mapInPandas(fn, schema)


def flat_map(df: DataFrame, table_function, name: str, args: list[str], keep: list[str] | None = None) -> DataFrame:
    """Rows of a user's table function (``@udtf``) applied to each input row, joined
    laterally so the ``keep`` columns of the input row carry over."""
    spark = df.sparkSession
    spark.udtf.register(name, table_function)
    view = f"{name}_input"
    df.createOrReplaceTempView(view)
    carried = [f"i.`{c}`" for c in (keep or [])]
    call_args = ", ".join(f"i.`{a}`" for a in args)
    return spark.sql(f"SELECT {', '.join(carried + ['t.*'])} FROM {view} i, LATERAL {name}({call_args}) t")


def fold_by_key(
    df: DataFrame,
    key: str | None,
    value: str,
    zero,
    step: Callable,
    merge: Callable,
    result_type: str,
) -> DataFrame:
    """Folds ``value`` with a user's seed, step and merge functions, per ``key`` or overall.

    Each batch of rows first folds its own values per key, so one partial per key and batch
    is shuffled and a task holds the keys of one batch; ``applyInPandas`` then merges a key's
    partials. ``step(acc, x)`` folds a value in; ``merge(a, b)`` combines partials. As in
    any parallel fold, ``zero`` must be neutral for ``merge`` and both functions
    associative, so the result does not depend on partitioning. Keys and values reach the
    user's functions as plain Python values, so large integers stay exact beside nulls.
    """
    key_col = key or "_all"
    src = df.select((F.col(key) if key else F.lit(0)).alias(key_col), F.col(value).alias("_v"))
    key_type = dict(src.dtypes)[key_col]
    schema = f"`{key_col}` {key_type}, _p {result_type}"
    arrow_schema = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            acc: dict = {}
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                current = acc.get(k, zero)
                acc[k] = current if v is None else step(current, v)
            columns = [pa.array(list(part), field.type) for part, field in zip((acc.keys(), acc.values()), arrow_schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    part = src.mapInArrow(partials, schema)

    def merged(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = zero
        for p in pdf["_p"]:
            acc = merge(acc, p)
        return pd.DataFrame({key_col: [pdf[key_col].iloc[0]], "result": [acc]})

    out = part.groupBy(key_col).applyInPandas(merged, f"`{key_col}` {key_type}, result {result_type}")
    if key is None:
        # a global aggregate always gives one row, so an empty input folds to the seed
        return out.agg(F.coalesce(F.first("result", ignorenulls=True), F.lit(zero).cast(result_type)).alias("result"))
    return out


def for_each_partition(df: DataFrame, fn: Callable[[Iterator], None]) -> None:
    """Runs a user's side effect once per partition (an action)."""
    df.foreachPartition(fn)
