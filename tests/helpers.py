"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import math
import os
import re
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from larder.catalog import build_job_sql
from larder.sources import schemas
from larder.workspace import create_small_df

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_inputs(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet and return the directory; unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in schemas.INPUT_TABLES.items():
        schema = pa.schema(
            {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from the given tuples."""
    ddl = schema if isinstance(schema, str) else schemas.to_ddl(schema)
    names = [column.split()[0] for column in ddl.split(", ")]
    return create_small_df(
        spark, [dict(zip(names, row, strict=True)) for row in rows], ddl
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the input tables and return the result."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def expected_result(data_dir: str, job: str) -> pa.Table:
    """Compute a job's expected result from its reference SQL."""
    return run_sql(data_dir, build_job_sql(job))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, in a sort order that ignores floating-point rounding error."""
    table = _as_arrow(result)
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan, after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("\n+- == Initial Plan ==")[0]


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan of `df`."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def spy_on_parquet_writes(monkeypatch, capture=lambda df: df) -> list:
    """Patch the Parquet writer and return a list that records `capture(df)` for each write."""
    original_write = DataFrameWriter.parquet
    captured = []

    def spy_write(writer, *args):
        captured.append(capture(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return captured


def rows_scanned(df: DataFrame) -> int:
    """Execute `df` and return the total rows output by its scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        leaves.apply(n).metrics().get("numOutputRows") for n in range(leaves.size())
    )
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, comparing doubles with a tolerance."""
    actual_table = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _column_types(actual_table) == _column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    for left, right in zip(
        sorted_rows(actual_table), sorted_rows(expected), strict=True
    ):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} differs from {right}"


def assert_binomial_count(count: int, trials: int, probability: float) -> None:
    """Assert that a count is within five binomial standard deviations of its expected value."""
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve from the rank sum of the positive rows."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / negatives


def assert_same_values(
    left: pd.DataFrame, right: pd.DataFrame, columns: list[str]
) -> None:
    """Assert that two pandas DataFrames have the same rows in `columns`, including duplicates."""
    sorted_dfs = [
        df[columns].sort_values(columns, ignore_index=True) for df in (left, right)
    ]
    pd.testing.assert_frame_equal(*sorted_dfs, check_dtype=False, rtol=1e-9)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return str(data_type).removeprefix("large_").partition("[")[0]

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _normalize_value(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    exact = [
        str(v) if isinstance(v, list) else 0 if isinstance(v, float) else v for v in row
    ]
    doubles = [float(f"{value:.9g}") for value in row if isinstance(value, float)]
    return [[(value is None, value) for value in exact], doubles]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
