"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` turns text into a VARIANT (null when the text is not JSON); fields are
then read by JSON type, so a number never passes for a string or the other way round.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

_END = "end of the text"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _path(field: str) -> str:
    escaped = field.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def parse_object(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is one JSON object and nothing else, else null.

    The parser stops after the first value, so the text is parsed as the first element of
    an array: only if nothing follows the object is the end mark the second element.
    Repeated names need ``spark.sql.variant.allowDuplicateKeys`` (see ``runnel.session``).
    """
    t = _col(text)
    v = F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{_END}"]')))
    whole = F.try_variant_get(v, "$[1]", "string") == F.lit(_END)
    return F.when(t.rlike(r"^[ \t\n\r]*\{") & whole, F.try_variant_get(v, "$[0]", "variant"))


def text_fields(text: Column | str, names: list[str]) -> Column:
    """A struct with a field ``f<i>`` for each name of a JSON object: strings as written, other
    values as their JSON text (numbers as the document writes them: ``1.50`` stays ``1.50``),
    missing and null as null."""
    t = _col(text)
    values = F.from_json(t, "map<string,string>")

    def value(name: str) -> Column:
        parsed = F.try_element_at(values, F.lit(name))
        # the parser shortens numbers, so the one of equal value after the name is taken instead
        written = F.regexp_extract_all(t, F.lit(rf'(?<!\\)"{re.escape(name)}"\s*:\s*(-?\d[0-9.eE+-]*)'), F.lit(1))
        same = F.filter(written, lambda w: w.try_cast("double") == parsed.try_cast("double"))
        return F.coalesce(F.get(same, F.lit(0)), parsed)

    return F.struct(*[value(name).alias(f"f{i}") for i, name in enumerate(names)])


def field(v: Column, name: str) -> Column:
    """The top-level field ``name`` of VARIANT ``v`` as a VARIANT (null when missing)."""
    return F.try_variant_get(v, _path(name), "variant")


def json_type(v: Column) -> Column:
    """SQL type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, OBJECT<...>, VOID..."""
    return F.schema_of_variant(v)


def string_field(v: Column, name: str) -> Column:
    """The field's text when it is a JSON string; null when missing, JSON null or another type."""
    f = field(v, name)
    return F.when(json_type(f) == F.lit("STRING"), F.try_variant_get(f, "$", "string"))


def integer_field(v: Column, name: str) -> Column:
    """The field as bigint when it is a JSON integer; null otherwise (strings, decimals, missing)."""
    f = field(v, name)
    return F.when(json_type(f) == F.lit("BIGINT"), F.try_variant_get(f, "$", "bigint"))


def string_array_field(v: Column, name: str) -> Column:
    """The field as array<string> when it is a JSON array; non-string elements become null."""
    f = field(v, name)
    arr = F.try_variant_get(f, "$", "array<variant>")
    return F.when(
        F.startswith(json_type(f), F.lit("ARRAY")),
        F.transform(arr, lambda e: F.when(json_type(e) == F.lit("STRING"), F.try_variant_get(e, "$", "string"))),
    )


_SPACE = re.compile(r"[ \t\n\r]*")
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, strict=False)  # numbers are not needed as such


def written_fields(text: str) -> dict[str, bytes]:
    """The fields of a JSON object that are not null: a string's characters, or else the JSON
    text exactly as written, in UTF-8. Of a repeated name the last value counts."""
    fields, skip = {}, lambda at: _SPACE.match(text, at).end()
    at = skip(skip(0) + 1)
    while text[at] != "}":
        name, at = _DECODER.raw_decode(text, at)
        start = skip(skip(at) + 1)  # after the colon
        value, at = _DECODER.raw_decode(text, start)
        fields[name] = None if value is None else value if text[start] == '"' else text[start:at]
        at = skip(at)
        at = skip(at + 1) if text[at] == "," else at
    return {name: value.encode("utf-8", "replace") for name, value in fields.items() if value is not None}


@F.pandas_udf(MapType(StringType(), BinaryType()))
def object_fields(texts: pd.Series) -> pd.Series:
    """``written_fields`` of each text, null for null. The texts must be JSON objects."""
    return texts.map(written_fields, na_action="ignore")


class _Written(float):
    """A number written with a fraction or an exponent."""


_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", _Written: "double"}


def _no_json(constant: str) -> None:
    raise ValueError(constant)  # NaN and Infinity


def value_paths(text: str) -> list[tuple[str, str]] | None:
    """(path, type) of every value inside a JSON object, each pair once; None for other texts.

    A path joins field names by dots, with [] for an element of a list. Of a repeated name the
    last value counts.
    """
    try:
        document = json.loads(text, parse_float=_Written, parse_int=lambda _: 0, parse_constant=_no_json, strict=False)
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None
    found, left = set(), [("", document)]
    while left:
        above, value = left.pop()
        inside = value.items() if isinstance(value, dict) else (("[]", element) for element in value)
        for name, part in inside:
            path = f"{above}{name}" if isinstance(value, list) or not above else f"{above}.{name}"
            found.add((path, _TYPES[type(part)]))
            if isinstance(part, (dict, list)):
                left.append((path, part))
    return sorted(found)


@F.pandas_udf(ArrayType(StructType().add("path", StringType()).add("type", StringType())))
def object_paths(texts: pd.Series) -> pd.Series:
    """``value_paths`` of each text, null for null."""
    return texts.map(value_paths, na_action="ignore")
