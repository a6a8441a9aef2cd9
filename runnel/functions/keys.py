"""Key routing expressions: a base-31 hash of a key's first three UTF-16 code units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(key: Column) -> Column:
    """Length of the text in UTF-16 code units (a surrogate pair counts two)."""
    return (F.octet_length(F.encode(key, "UTF-16BE")) / 2).cast("int")


def utf16_unit(key: Column, i: int) -> Column:
    """The ``i``-th (0-based) UTF-16 code unit of the text as an int."""
    unit = F.substring(F.encode(key, "UTF-16BE"), 2 * i + 1, 2)
    return F.conv(F.hex(unit), 16, 10).cast("int")


def prefix_hash(key: Column, buckets: int) -> Column:
    """``(961*c0 + 31*c1 + c2) mod buckets`` over the first three UTF-16 code units."""
    h = F.lit(961) * utf16_unit(key, 0) + F.lit(31) * utf16_unit(key, 1) + utf16_unit(key, 2)
    return F.pmod(h.cast("bigint"), F.lit(buckets)).cast("int")


def route_partition(key: Column, partitions: int, reserved: list[str]) -> tuple[Column, Column]:
    """(target partition, reject reason). Reserved keys go to the last partition; other
    keys of at least three code units by :func:`prefix_hash` over the others; null and
    shorter keys get a reason and no partition."""
    if partitions < 2:
        raise ValueError("routing needs at least 2 partitions")
    too_short = utf16_length(key) < 3
    reason = F.when(key.isNull(), F.lit("null key")).when(
        ~key.isin(list(reserved)) & too_short, F.lit("key shorter than 3 characters")
    )
    target = (
        F.when(key.isNull(), F.lit(None).cast("int"))
        .when(key.isin(list(reserved)), F.lit(partitions - 1))
        .when(too_short, F.lit(None).cast("int"))
        .otherwise(prefix_hash(key, partitions - 1))
    )
    return target, reason
