"""Customer-level and row-level sampling, with completeness and fidelity checks."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.draws import SEED, UNUSED, assign_split, uniform
from larder.functions.labels import first_match
from larder.functions.ratios import Ratio, percent, wide
from larder.operators.joins import (
    join_dimension,
    hint_merge_join,
    union_all,
    with_totals,
)
from larder.operators.profiling import aggregate_to_rows, sum_or_zero
from larder.workspace import shuffle_partition_count

CUSTOMER_FRACTION = 0.21
QUICK_RUN_FRACTION = 0.1
# Order line counts for a standard sample. The minimum and maximum scale with other targets.
MIN_SAMPLE_LINES = 5_000_000
TARGET_SAMPLE_LINES = 7_000_000
MAX_SAMPLE_LINES = 10_000_000
OVERSAMPLING_FACTOR = Fraction(11, 10)
MAX_BASKET_DRIFT = 1

_MAX_DUPLICATES_PER_CHUNK = 10_000


class OrderHistory(NamedTuple):
    """Raw orders and their raw order lines."""

    orders: DataFrame
    lines: DataFrame


def plan_sample(history: OrderHistory, targets: Sequence[int]) -> DataFrame:
    """Estimate how many customers to sample for each target number of order lines."""
    user_count = (
        history.orders.select("user_id")
        .distinct()
        .agg(F.count("*").alias("total_users"))
    )
    totals = with_totals(history.lines.agg(F.count("*").alias("line_rows")), user_count)
    target = F.col("target_rows")
    total_lines = F.col("line_rows")
    total_users = F.col("total_users")

    def estimate_user_count(scale: Fraction) -> Column:
        numerator = wide(total_users) * target * scale.numerator
        return F.least(
            total_users, Ratio(numerator, wide(total_lines) * scale.denominator).floor()
        )

    def compute_target_ratio(sampled_users: Column) -> Ratio:
        return Ratio(wide(sampled_users) * total_lines, wide(total_users) * target)

    min_ratio = Fraction(MIN_SAMPLE_LINES, TARGET_SAMPLE_LINES)
    max_ratio = Fraction(MAX_SAMPLE_LINES, TARGET_SAMPLE_LINES)
    initial_users = estimate_user_count(Fraction(1))
    should_oversample = ~compute_target_ratio(initial_users).at_least(min_ratio)
    adjusted_target = F.when(
        should_oversample, target * float(OVERSAMPLING_FACTOR)
    ).otherwise(target)
    sampled_users = F.when(
        should_oversample, estimate_user_count(OVERSAMPLING_FACTOR)
    ).otherwise(initial_users)
    target_ratio = compute_target_ratio(sampled_users)
    return (
        totals.withColumn(
            "target_rows", F.explode(F.lit(list(targets)).cast("array<bigint>"))
        )
        .filter((total_lines > 0) & (total_users > 0))
        .select(
            "target_rows",
            "line_rows",
            "total_users",
            F.least(adjusted_target / total_lines, F.lit(1.0)).alias("fraction"),
            sampled_users.alias("users_to_sample"),
            (sampled_users.cast("double") * total_lines / total_users).alias(
                "expected_rows"
            ),
            should_oversample.alias("buffered"),
            (target_ratio.at_least(min_ratio) & target_ratio.at_most(max_ratio)).alias(
                "within_target"
            ),
        )
    )


def is_sampled_customer(
    fraction: float = CUSTOMER_FRACTION, seed: int = SEED
) -> Column:
    """Return whether the row's customer is sampled. A larger fraction selects a superset."""
    return F.isnotnull("user_id") & (uniform(["user_id"], "customer", seed) < fraction)


def sample_customers(
    history: OrderHistory, fraction: float = CUSTOMER_FRACTION, seed: int = SEED
) -> OrderHistory:
    """Sample customers and return all of their orders and order lines."""
    orders = history.orders.filter(is_sampled_customer(fraction, seed))
    order_ids = orders.select("order_id").distinct()
    return OrderHistory(
        orders, join_dimension(history.lines, order_ids, "order_id", how="left_semi")
    )


def with_sampling_metadata(
    lines: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Add the seed and fraction to each order line so that the sample can be reproduced."""
    return lines.withColumns(
        {"sampling_seed": F.lit(seed), "sampling_fraction": F.lit(float(fraction))}
    )


def compare_customer_histories(
    full: OrderHistory, sample: OrderHistory, is_sampled: Column
) -> DataFrame:
    """Count each customer's orders and order lines in the full data and in the sample.

    `reached` is true if the sample has a line for any of the customer's order ids. If two
    customers share an order id, it can be true for one who was not sampled.
    """
    order_counts = _count_full_and_sample(
        full.orders, sample.orders, ["user_id", "order_id"], "orders"
    )
    line_counts = _count_full_and_sample(
        full.lines, sample.lines, ["order_id"], "lines"
    )
    return (
        join_dimension(
            order_counts.filter(F.isnotnull("user_id")),
            hint_merge_join(line_counts),
            "order_id",
            how="left",
        )
        .groupBy("user_id")
        .agg(
            F.sum("full_orders").alias("full_orders"),
            sum_or_zero("full_lines").alias("full_lines"),
            is_sampled.alias("sampled"),
            F.sum("kept_orders").alias("kept_orders"),
            sum_or_zero(F.when(F.col("kept_orders") > 0, F.col("kept_lines"))).alias(
                "kept_lines"
            ),
            (sum_or_zero("kept_lines") > 0).alias("reached"),
        )
    )


def check_history_completeness(history_counts: DataFrame) -> DataFrame:
    """Check that sampled customers' histories are complete and all others are absent.

    Takes the output of `compare_customer_histories` and returns one summary row.
    """
    sampled_flag = F.col("sampled").cast("long")
    has_mismatch = (F.col("kept_orders") != F.col("full_orders") * sampled_flag) | (
        F.col("kept_lines") != F.col("full_lines") * sampled_flag
    )
    return history_counts.agg(
        F.count("*").alias("customers"),
        F.count_if("sampled").alias("sampled_customers"),
        F.count_if(has_mismatch).alias("broken_histories"),
    ).withColumn("passed", F.col("broken_histories") == 0)


def compute_sample_fidelity(
    full: OrderHistory, sample: OrderHistory, history_counts: DataFrame
) -> DataFrame:
    """Compare sample and full data on size, customer and product coverage and mean basket size."""

    def compare_measures(counts: DataFrame, **measures: Sequence[Column]) -> DataFrame:
        agg_structs = [
            F.struct(
                F.lit(name).alias("measure"),
                full_agg.cast("double").alias("full_value"),
                sample_agg.cast("double").alias("sample_value"),
            )
            for name, (full_agg, sample_agg) in measures.items()
        ]
        return aggregate_to_rows(counts, agg_structs)

    line_counts = [F.col("full_lines"), F.col("kept_lines")]
    comparisons = [
        compare_measures(
            _count_full_and_sample(full.lines, sample.lines, ["order_id"], "lines"),
            lines=[sum_or_zero(count) for count in line_counts],
            avg_basket=[F.avg(F.when(count > 0, count)) for count in line_counts],
        ),
        compare_measures(
            _count_full_and_sample(full.lines, sample.lines, ["product_id"], "lines"),
            products=[F.count_if(count > 0) for count in line_counts],
        ),
        compare_measures(
            history_counts,
            users=[F.count_if(F.col("full_lines") > 0), F.count_if("reached")],
        ),
    ]
    measure = F.col("measure")
    sample_value = F.col("sample_value")
    passed = first_match(
        [
            (
                measure == "lines",
                sample_value.between(MIN_SAMPLE_LINES, MAX_SAMPLE_LINES),
            ),
            (
                measure == "avg_basket",
                F.abs(sample_value - F.col("full_value")) < MAX_BASKET_DRIFT,
            ),
        ]
    )
    return union_all(comparisons).withColumns(
        {"sample_pct": percent(sample_value, "full_value"), "passed": passed}
    )


def split_rows(df: DataFrame, fraction: float = 1.0, seed: int = SEED) -> DataFrame:
    """Add a `split` column that assigns a sampled `fraction` of the rows to train or test.

    Duplicate rows are distinguished by a new `copy_no` column and sampled independently, so the
    proportions hold however often a row repeats.
    """
    indexed = with_duplicate_index(df)
    is_sampled = uniform(indexed.columns, "row", seed) < fraction
    split = F.when(is_sampled, assign_split(indexed.columns, seed=seed)).otherwise(
        UNUSED
    )
    return indexed.withColumn("split", split)


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add `copy_no`, a zero-based index within each group of identical rows.

    Duplicates are counted before the shuffle and exploded again after it. To avoid skew, heavily
    duplicated rows are exploded in chunks that are distributed across the cluster.
    """
    num_copies = F.col("_copies")
    chunk_start = F.col("_first")
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    small_groups = row_counts.filter(
        num_copies <= _MAX_DUPLICATES_PER_CHUNK
    ).withColumn("_first", F.lit(0))
    chunked_groups = (
        row_counts.filter(num_copies > _MAX_DUPLICATES_PER_CHUNK)
        .withColumn(
            "_first",
            F.explode(
                F.sequence(F.lit(0), num_copies - 1, F.lit(_MAX_DUPLICATES_PER_CHUNK))
            ),
        )
        .repartition(shuffle_partition_count(df.sparkSession))
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + _MAX_DUPLICATES_PER_CHUNK, num_copies) - 1
    )
    return small_groups.unionByName(chunked_groups).select(
        *df.columns, F.explode(indices).alias("copy_no")
    )


def _count_full_and_sample(
    full: DataFrame, sample: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Count rows per key in both inputs, as `full_<suffix>` and `kept_<suffix>`, in one shuffle."""
    combined = full.select(*keys, F.lit(False).alias("kept")).union(
        sample.select(*keys, F.lit(True))
    )
    return combined.groupBy(*keys).agg(
        F.count_if(~F.col("kept")).alias(f"full_{suffix}"),
        F.count_if("kept").alias(f"kept_{suffix}"),
    )
