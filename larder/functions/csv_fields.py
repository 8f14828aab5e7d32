"""Column expressions for splitting CSV records and strictly parsing numeric fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# A quoted or unquoted field and its comma. Possessive to avoid backtracking on long fields.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def file_name() -> Column:
    """Return the base name of a record's `source_file`."""
    return F.substring_index("source_file", "/", -1)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""


def split_fields(line: Column) -> Column:
    """Split a record into unquoted fields. Empty fields become empty strings."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a field as `data_type`, returning null if it is empty or invalid.

    This is stricter than a cast, which would accept padded numbers, `NaN` or `1d`.
    """
    if data_type == "string":
        return F.when(field != "", field)
    value = field.try_cast(data_type)
    if data_type == "double":
        return F.when(field.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)
    return F.when(field.rlike(_INTEGER), value)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
