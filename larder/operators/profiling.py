"""Generic single-pass data quality checks and table profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.ratios import percent
from larder.operators.joins import union_all
from larder.operators.ranking import top_k


def build_quality_report(
    df: DataFrame, key: str, valid_ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Return one row per check: nulls per column, duplicates by `key` and out-of-range values.

    Nulls are not also reported as out of range. Null keys count as one key.
    """
    violations = {("NULLS", name): F.count_if(F.isnull(name)) for name in df.columns}
    violations["DUPLICATES", key] = F.count("*") - 1
    for name, (low, high) in valid_ranges.items():
        violations["OUT_OF_RANGE", name] = F.count_if(~F.col(name).between(low, high))
    per_key = df.groupBy(key).agg(
        F.count("*").alias("_rows"),
        *[
            count.alias(f"_{check}_{name}")
            for (check, name), count in violations.items()
        ],
    )
    checks = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(name).alias("column_name"),
            sum_or_zero(f"_{check}_{name}").alias("bad_rows"),
        )
        for check, name in violations
    ]
    totals = per_key.agg(
        F.sum("_rows").alias("all_rows"), F.array(*checks).alias("checks")
    )
    return totals.select("all_rows", F.inline("checks")).select(
        "check_name",
        "column_name",
        "bad_rows",
        percent("bad_rows", "all_rows").alias("bad_pct"),
        (F.col("bad_rows") == 0).alias("passed"),
    )


def profile_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise a key's uniqueness and skew in one row. Null is treated as a regular value."""
    row_count = sum_or_zero("count")
    distinct_keys = F.count("*")
    per_key = df.groupBy(*keys).count()
    return per_key.agg(
        F.lit(",".join(keys)).alias("key_name"),
        row_count.alias("row_count"),
        distinct_keys.alias("distinct_keys"),
        (row_count - distinct_keys).alias("surplus_rows"),
        F.try_divide(row_count, distinct_keys).alias("rows_per_key"),
        F.max("count").alias("max_rows_per_key"),
    )


def count_missing_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null rows and the affected products for each column."""
    per_product = df.groupBy("product_id").agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.isnull(name)).alias(name) for name in columns],
    )
    null_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            sum_or_zero("_rows").alias("row_count"),
            sum_or_zero(name).alias("null_rows"),
            F.count(F.when(F.col(name) > 0, F.col("product_id"))).alias(
                "affected_products"
            ),
        )
        for name in columns
    ]
    return aggregate_to_rows(per_product, null_stats)


def value_counts(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return each column's `k` most frequent values. Null is counted and ranks last in ties."""
    values = df.unpivot([], list(columns), "attribute", "value")
    counts = values.groupBy("attribute", "value").agg(F.count("*").alias("row_count"))
    order_by = [F.desc("row_count"), F.asc_nulls_last("value")]
    top_values = top_k(counts, order_by, k, "value_rank", by=["attribute"])
    return top_values.select("attribute", "value_rank", "value", "row_count")


def summarise_tables(
    tables: Mapping[str, DataFrame],
    measures: Mapping[str, tuple[str, Column]] | None = None,
) -> DataFrame:
    """Return each table's row count, column count and any additional `measures`.

    Each measure is a (required column, aggregate) pair; it is null for tables without that column.
    """

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            *[
                (
                    aggregate
                    if required_col in df.columns
                    else F.lit(None).cast("long")
                ).alias(measure)
                for measure, (required_col, aggregate) in (measures or {}).items()
            ],
        )

    return union_all(summarise_table(name, df) for name, df in tables.items())


def distinct_id_measures(*entities: str) -> dict[str, tuple[str, Column]]:
    """Build `summarise_tables` measures that count the distinct values of each `<entity>_id`."""
    return {
        f"distinct_{entity}s": (f"{entity}_id", F.count_distinct(f"{entity}_id"))
        for entity in entities
    }


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if the input is empty."""
    return df.agg(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))
