"""Headed CSV from landed text lines, with a width check against the header.

Lines arrive as (file_path, line) rows, so the check is an expression per row: no line is
dropped silently by a parse mode, and counts stay the same however the result is pruned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.session import stored_apart

BOM = "\ufeff"


def clean_line(line: Column) -> Column:
    """The line without a trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r\\z", ""), f"^{BOM}", "")


def field_count(line: Column) -> Column:
    """Number of fields: commas outside double-quoted spans, plus one; trailing empty
    fields count. A quote that is never closed runs to the end of the line."""
    unquoted = F.regexp_replace(line, r'"[^"]*(?:"|\z)', "")
    return F.size(F.split(unquoted, ",", -1))


CSV_PARSE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def checked_csv(lines: DataFrame, header: str, line_col: str = "line", keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) from CSV text lines, which are measured once and stored.

    Lines equal to ``header`` (after cleaning) are dropped wherever they sit. A line with
    exactly as many fields as the header is parsed: quotes around a value are removed,
    doubled quotes become one, an empty field is null, all other text is kept as is.
    Every other line, empty lines included, is a reject with its width.
    """
    names = header.split(",")
    width = len(names)
    keep = list(keep or [])
    cleaned = lines.select(*keep, clean_line(F.col(line_col)).alias("_line"))
    body = cleaned.where(F.col("_line") != F.lit(header)).withColumn("_width", field_count(F.col("_line")))
    schema = ", ".join(f"`{n}` string" for n in names)
    fitting, others = stored_apart(body, F.col("_width") == width, "checked_csv")
    rows = fitting.select(
        *keep, F.from_csv(F.col("_line"), schema, CSV_PARSE_OPTIONS).alias("_r")
    ).select(*keep, *[F.col("_r").getField(n).alias(n) for n in names])
    rejects = others.select(
        *keep, F.col("_line").alias("line"), F.col("_width").alias("fields")
    )
    return rows, rejects
