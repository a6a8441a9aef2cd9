"""String column expressions: tokenising with Java split rules, null-safe text, concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's ``\s`` class: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(text: Column | str, delimiter: str) -> Column:
    """Split at every match of the one-character regex ``delimiter`` like Java's ``String.split``.

    Leading and inner empty tokens are kept and trailing empty tokens dropped. The empty
    string gives one empty token; a string made only of delimiters gives none.
    """
    c = _col(text)
    # \z is the very end; Java's $ would also match before a final line break
    stripped = F.regexp_replace(c, f"{delimiter}+\\z", "")
    return F.when((stripped == F.lit("")) & (c != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(stripped, delimiter, -1)
    )


def split_space(text: Column | str) -> Column:
    """Tokens between single spaces (U+0020); tabs and other characters stay inside tokens."""
    return split_keep_inner(text, " ")


def split_whitespace(text: Column | str) -> Column:
    """Tokens between single whitespace characters; each one is a delimiter."""
    return split_keep_inner(text, WHITESPACE_CLASS)


def null_to_empty(c: Column | str) -> Column:
    """Any value as text, null as the empty string."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def concat_suffix(c: Column | str, suffix: str) -> Column:
    """Text with a suffix appended; null stays null."""
    return F.concat(_col(c), F.lit(suffix))


def truncate_preview(c: Column | str, width: int = 20) -> Column:
    """Text cut to ``width`` characters: longer text keeps ``width - 3`` characters plus ``...``."""
    col = _col(c)
    return F.when(F.char_length(col) > width, F.concat(F.substring(col, 1, width - 3), F.lit("..."))).otherwise(col)
