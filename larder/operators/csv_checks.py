"""Type inference and validation over CSV text given as rows of (source_file, line_no, line)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.csv_fields import file_name, is_blank, parse_field, split_fields
from larder.functions.labels import first_match

# Ordered from narrowest to widest; each type accepts all values of the preceding types.
INFERABLE_TYPES = ("int", "bigint", "double", "string")


def infer_column_types(text_lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column, across all files with the same name."""
    column_keys = ["file_name", "position"]
    string_type_index = INFERABLE_TYPES.index("string")
    type_index = first_match(
        (parse_field(F.col("field"), data_type).isNotNull(), index)
        for index, data_type in enumerate(INFERABLE_TYPES)
    )
    column_stats = (
        _extract_fields(_filter_data_records(text_lines))
        .filter(F.col("field") != "")
        .select(*column_keys, type_index.alias("width"))
        .groupBy(*column_keys)
        .agg(
            F.max("width").alias("widest"),
            F.count("*").alias("filled_values"),
            F.count_if(F.col("width") == string_type_index).alias("non_numeric_values"),
        )
    )
    header_fields = _extract_fields(text_lines.filter(F.col("line_no") == 1))
    headers = header_fields.groupBy(*column_keys).agg(
        F.min(parse_field(F.col("field"), "string")).alias("column_name")
    )
    default_stats = {
        "widest": string_type_index,
        "filled_values": 0,
        "non_numeric_values": 0,
    }
    columns = headers.join(column_stats, column_keys, "left").fillna(default_stats)
    return columns.select(
        "file_name",
        (F.col("position") + 1).alias("column_position"),
        "column_name",
        F.get(F.lit(list(INFERABLE_TYPES)), F.col("widest")).alias("inferred_type"),
        "filled_values",
        "non_numeric_values",
    )


def find_malformed_records(
    text_lines: DataFrame, schemas: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return records that do not match their schema in `schemas`, which is keyed by file name."""
    is_file = {name: file_name() == name for name in schemas}
    records = _filter_data_records(text_lines).filter(file_name().isin(*schemas))
    # Exploding a one-element array keeps the final filter from splitting the line once per check.
    tokenized = records.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line"))))
    )
    expected_count = first_match(
        (is_file[name], len(schema)) for name, schema in schemas.items()
    )
    bad_column = first_match(
        (is_file[name], _first_bad_column(schema)) for name, schema in schemas.items()
    )
    field_count = F.size("fields")
    reason = first_match(
        [
            (field_count < expected_count, "TOO_FEW_FIELDS"),
            (field_count > expected_count, "TOO_MANY_FIELDS"),
            (F.isnotnull("bad_column"), "BAD_VALUE"),
        ]
    )
    return (
        tokenized.withColumn(
            "bad_column", F.when(field_count == expected_count, bad_column)
        )
        .select("source_file", "line_no", "line", reason.alias("reason"), "bad_column")
        .filter(F.isnotnull("reason"))
    )


def _first_bad_column(schema: Mapping[str, str]) -> Column:
    def is_invalid(position: int, data_type: str) -> Column:
        field = F.get("fields", position)
        return (field != "") & parse_field(field, data_type).isNull()

    return first_match(
        (is_invalid(position, data_type), name)
        for position, (name, data_type) in enumerate(schema.items())
    )


def _filter_data_records(text_lines: DataFrame) -> DataFrame:
    return text_lines.filter((F.col("line_no") > 1) & ~is_blank(F.col("line")))


def _extract_fields(text_lines: DataFrame) -> DataFrame:
    fields = F.posexplode(split_fields(F.col("line"))).alias("position", "field")
    return text_lines.select(file_name().alias("file_name"), fields)
