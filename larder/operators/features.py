"""Customer, product and customer-product features.

Lines are aggregated once per order and once per customer and product, and all features derive from
those two results. After aggregation, even a skewed account with a third of all lines has at most
one row per catalogue product, which bounds the size of the per-customer window partitions below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import labels
from larder.functions.labels import STANDARD_CUTOFFS, RfmCutoffs
from larder.operators.baskets import count_items
from larder.operators.cleaning import PRODUCT_NAMES
from larder.operators.joins import broadcast_if_small, join_dimension, hint_merge_join
from larder.operators.ranking import with_row_number
from larder.workspace import materialize

FAVORITE_PRODUCTS = 3

USER_PRODUCT_KEYS = ("user_id", "product_id")
RFM_SCORES = {
    "recency": "rfm_recency_score",
    "frequency": "rfm_frequency_score",
    "monetary": "rfm_monetary_score",
}
USER_PRODUCT_FEATURES = (
    "user_product_order_count",
    "user_product_reorders",
    "user_product_avg_cart_position",
    "user_product_last_order_number",
    "user_product_reorder_rate",
    "product_rank_for_user",
    "is_favorite_product",
)
BUYER_COUNTS = ("unique_users_ordered", "flagged_buyers")

_PRODUCT_SUM_COLUMNS = (
    "lines",
    "reorders",
    "cart_position_sum",
    "cart_positions",
    "first_order_lines",
)
_PRODUCT_DETAIL_COLUMNS = ("product_id", *PRODUCT_NAMES, "product_reorder_rate")
# Exclusive upper bound on name indices, so a line count and a name index pack into one long.
_NAME_INDEX_RANGE = 2**31


def order_sort_key() -> Column:
    """Return the sort key for a customer's orders: order number, with order id as tie-breaker."""
    return F.struct("order_number", "order_id")


def mark_last_orders(orders: DataFrame) -> DataFrame:
    """Add `is_last`, true for each customer's latest order, without sorting the order history."""
    latest = orders.groupBy("user_id").agg(
        F.max_by("order_id", order_sort_key()).alias("_last_id")
    )
    is_last = (F.col("order_id") == F.col("_last_id")).alias("is_last")
    return join_dimension(orders, latest, "user_id", how="left").select(
        *orders.columns, is_last
    )


def aggregate_order_lines(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count `lines` and `reorders` per order, and compute any additional aggregates."""
    counts = [F.count("*").alias("lines"), F.sum("reordered").alias("reorders")]
    return lines.groupBy("order_id").agg(*counts, *extra_aggs)


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the totals from `aggregate_order_lines`, which are null for orders without lines."""
    return orders.join(
        hint_merge_join(aggregate_order_lines(lines)), "order_id", "left"
    )


def compute_customer_rfm(
    orders: DataFrame, order_totals: DataFrame, cutoffs: RfmCutoffs = STANDARD_CUTOFFS
) -> DataFrame:
    """Compute order statistics, RFM scores and segment for each customer with at least one line.

    The data has no dates or prices, so recency is the gap before the latest order and basket size
    is a proxy for spend. `order_totals` comes from `aggregate_order_lines`; rows with no match in
    `orders` are ignored.
    """
    stats = (
        orders.join(hint_merge_join(order_totals), "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.max_by("days_since_prior_order", order_sort_key()).alias("recency_days"),
            F.count("*").alias("total_orders"),
            F.avg("days_since_prior_order").alias("avg_days_between_orders"),
            F.avg("order_dow").alias("avg_order_dow"),
            F.avg("order_hour_of_day").alias("avg_order_hour"),
            F.sum("lines").alias("total_items"),
            F.avg("lines").alias("avg_basket_size"),
            F.sum("reorders").alias("total_reorders"),
        )
        .filter(F.col("total_items") > 0)
    )
    scores = (
        labels.rfm_score(
            F.col("recency_days") <= days for days in cutoffs.max_recency_days
        ),
        labels.rfm_score(
            F.col("total_orders") >= count for count in cutoffs.min_orders
        ),
        labels.rfm_score(
            F.col("avg_basket_size") >= size for size in cutoffs.min_basket_size
        ),
    )
    return stats.withColumns(
        dict(zip(RFM_SCORES.values(), scores, strict=True))
    ).withColumns(
        {
            "rfm_segment": labels.rfm_segment(*map(F.col, RFM_SCORES.values())),
            "user_reorder_ratio": F.col("total_reorders") / F.col("total_items"),
        }
    )


def aggregate_purchases(lines: DataFrame) -> DataFrame:
    """Aggregate lines per customer and product. Spark prunes aggregates the caller does not use."""
    return lines.groupBy(*USER_PRODUCT_KEYS).agg(
        F.count("*").alias("lines"),
        F.sum("reordered").alias("reorders"),
        F.sum("add_to_cart_order").alias("cart_position_sum"),
        F.count("add_to_cart_order").alias("cart_positions"),
        F.max("order_number").alias("last_order_number"),
        F.count_if(F.col("order_number") == 1).alias("first_order_lines"),
    )


def compute_product_diversity(purchases: DataFrame) -> DataFrame:
    """Compute only `product_diversity_score`: a customer's ratio of distinct products to lines."""
    diversity = (F.count("*") / F.sum("lines")).alias("product_diversity_score")
    return purchases.groupBy("user_id").agg(diversity)


def compute_customer_diversity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Count each customer's distinct products, aisles and departments, and find their favourites.

    The favourite aisle and department are the names with the most lines, combining ids that share a
    name. A null name can be the favourite, but ranks last in ties. Names are encoded as indices in
    sort order before aggregation, which avoids sorting all the groups.
    """
    categories = ("aisle", "department")
    names = products.select(
        F.explode(F.array(*[f"{c}_name" for c in categories])).alias("name")
    )
    names = materialize(with_row_number(names.dropna().distinct(), ["name"], "name_no"))
    for category in categories:
        name_indices = names.toDF(f"{category}_name", f"{category}_no")
        products = products.join(name_indices, f"{category}_name", "left")
    product_dim = products.select(
        "product_id", "aisle_id", "aisle_no", "department_id", "department_no"
    )
    category_rows = [
        F.struct(
            F.lit(index).alias("category"),
            F.col(f"{category}_id").alias("id"),
            F.col(f"{category}_no").alias("name_no"),
        )
        for index, category in enumerate(categories)
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("lines", "products")]
    # Repartition before the product join widens the rows; all three aggregations reuse the shuffle.
    by_customer = purchases.select(*USER_PRODUCT_KEYS, "lines").repartition("user_id")
    per_name = (
        join_dimension(
            by_customer,
            broadcast_if_small(materialize(product_dim)),
            "product_id",
            how="left",
        )
        .select(
            "user_id",
            "lines",
            F.lit(1).alias("products"),
            F.inline(F.array(*category_rows)),
        )
        .groupBy("user_id", "category", "id", "name_no")
        .agg(*sum_exprs)
        .groupBy("user_id", "category", "name_no")
        .agg(*sum_exprs, F.count("id").alias("ids"))
    )

    is_aisle = F.col("category") == categories.index("aisle")
    packed_key = (
        F.coalesce("name_no", F.lit(_NAME_INDEX_RANGE - 1))
        - F.col("lines") * _NAME_INDEX_RANGE
    )
    diversity = per_name.groupBy("user_id").agg(
        F.sum(F.when(is_aisle, F.col("products"))).alias("unique_products_ordered"),
        F.sum(F.when(is_aisle, F.col("ids"))).alias("unique_aisles_shopped"),
        F.sum(F.when(~is_aisle, F.col("ids"))).alias("unique_departments_shopped"),
        F.pmod(F.min(F.when(is_aisle, packed_key)), _NAME_INDEX_RANGE).alias(
            "aisle_no"
        ),
        F.pmod(F.min(F.when(~is_aisle, packed_key)), _NAME_INDEX_RANGE).alias(
            "department_no"
        ),
    )
    for category in categories:
        name_lookup = names.toDF(f"favorite_{category}", f"{category}_no")
        diversity = join_dimension(
            diversity, name_lookup, f"{category}_no", how="left"
        ).drop(f"{category}_no")
    return diversity


def build_customer_features(
    rfm: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the customer feature table from `compute_customer_rfm` and `aggregate_purchases`."""
    return rfm.join(compute_customer_diversity(purchases, products), "user_id").select(
        "user_id",
        F.col("recency_days").alias("days_since_last_order"),
        "recency_days",
        "total_orders",
        "avg_days_between_orders",
        F.col("total_items").alias("total_items_ever_ordered"),
        "avg_basket_size",
        *RFM_SCORES.values(),
        "rfm_segment",
        F.col("total_items").alias("total_products_ordered"),
        "unique_products_ordered",
        "unique_aisles_shopped",
        "unique_departments_shopped",
        (F.col("unique_products_ordered") / F.col("total_items")).alias(
            "product_diversity_score"
        ),
        "total_reorders",
        "total_items",
        "user_reorder_ratio",
        "favorite_department",
        "favorite_aisle",
        "avg_order_dow",
        "avg_order_hour",
        labels.day_type(F.col("avg_order_dow")).alias("preferred_order_day_type"),
        labels.daypart(F.col("avg_order_hour")).alias("preferred_order_time"),
    )


def buyer_count_exprs() -> list[Column]:
    """Return the per-product `BUYER_COUNTS` aggregates: all buyers, and those with a reorder flag."""
    return [
        F.count(column).alias(name)
        for column, name in zip(("*", "reorders"), BUYER_COUNTS)
    ]


def aggregate_product_totals(
    purchases: DataFrame, baskets: DataFrame | None = None
) -> DataFrame:
    """Compute counts and sums per product, which are additive across disjoint sets of customers."""
    totals = purchases.groupBy("product_id").agg(
        *buyer_count_exprs(),
        *[F.sum(name).alias(name) for name in _PRODUCT_SUM_COLUMNS],
    )
    if baskets is None:
        return totals
    order_counts = count_items(baskets).toDF("product_id", "unique_orders_with_product")
    return totals.join(order_counts, "product_id")


def derive_sales_metrics(totals: DataFrame) -> DataFrame:
    """Derive sales metrics from the output of `aggregate_product_totals`."""
    lines = F.col("lines")
    reorders = F.when(F.col("flagged_buyers") > 0, F.col("reorders"))
    metrics = {
        "total_times_ordered": lines,
        "times_reordered": reorders,
        "total_orders": lines,
        "product_reorder_rate": reorders / lines,
        "avg_cart_position": F.try_divide("cart_position_sum", "cart_positions"),
        "first_order_ratio": F.col("first_order_lines") / lines,
        "first_order_count": F.col("first_order_lines"),
    }
    return totals.withColumns(metrics).drop("flagged_buyers", *_PRODUCT_SUM_COLUMNS)


def compute_product_sales(purchases: DataFrame) -> DataFrame:
    """Compute sales metrics per product."""
    return derive_sales_metrics(aggregate_product_totals(purchases))


def popularity_sort_keys() -> list[Column]:
    """Return sort keys that put best sellers first, breaking ties by ascending product id."""
    return [F.desc("total_times_ordered"), F.asc("product_id")]


def rank_products(purchases: DataFrame) -> DataFrame:
    """Return the output of `compute_product_sales` with each product's `popularity_rank`."""
    return with_row_number(
        compute_product_sales(purchases), popularity_sort_keys(), "popularity_rank"
    )


def product_features(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Build the product feature table, excluding unsold products.

    `totals` is the output of `aggregate_product_totals` called with baskets.
    """
    metrics = with_row_number(
        derive_sales_metrics(totals), popularity_sort_keys(), "popularity_rank"
    )
    return metrics.join(products, "product_id").select(
        "product_id",
        *PRODUCT_NAMES,
        "total_times_ordered",
        "unique_users_ordered",
        "unique_orders_with_product",
        "times_reordered",
        "total_orders",
        "product_reorder_rate",
        "avg_cart_position",
        "first_order_ratio",
        "first_order_count",
        "popularity_rank",
    )


def with_user_product_features(
    purchases: DataFrame, num_favorites: int = FAVORITE_PRODUCTS
) -> DataFrame:
    """Add the `USER_PRODUCT_FEATURES`. `purchases` must include all of each customer's products."""
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("lines"), "product_id")
    ranked = purchases.withColumn(
        "product_rank_for_user", F.row_number().over(rank_window)
    )
    return ranked.withColumns(
        {
            "user_product_order_count": F.col("lines"),
            "user_product_reorders": F.col("reorders"),
            "user_product_avg_cart_position": F.try_divide(
                "cart_position_sum", "cart_positions"
            ),
            "user_product_last_order_number": F.col("last_order_number"),
            "user_product_reorder_rate": F.col("reorders") / F.col("lines"),
            "is_favorite_product": (
                F.col("product_rank_for_user") <= num_favorites
            ).cast("int"),
        }
    )


def build_customer_product_features(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the customer-product feature table, with product names and overall reorder rates."""
    sales = compute_product_sales(purchases).join(products, "product_id")
    return with_product_details(
        with_user_product_features(purchases),
        materialize(sales.select(*_PRODUCT_DETAIL_COLUMNS)),
    )


def with_product_details(user_products: DataFrame, sales: DataFrame) -> DataFrame:
    """Select the `USER_PRODUCT_FEATURES` and join each product's names and reorder rate."""
    user_products = user_products.select(
        "product_id", "user_id", *USER_PRODUCT_FEATURES
    )
    return join_dimension(
        user_products, sales.select(*_PRODUCT_DETAIL_COLUMNS), "product_id", how="left"
    )


def compute_interaction_stats(user_products: DataFrame) -> DataFrame:
    """Return one row with the size of the customer-product matrix and its number of favourites."""
    return user_products.agg(
        F.count("*").alias("pairs"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count_if(F.col("is_favorite_product") == 1).alias("favorite_rows"),
    )
