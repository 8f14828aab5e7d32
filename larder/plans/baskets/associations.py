"""Association rule jobs: mining, recommendations, shortlists and cart completion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import baskets, itemsets, rules
from larder.operators.cleaning import join_aggregates_to_orders
from larder.operators.features import mark_last_orders
from larder.operators.joins import join_dimension
from larder.operators.pairs import MIN_PAIR_SUPPORT, frequent_pairs
from larder.plans.baskets.contents import rank_top_pairs
from larder.plans.curation.silver import ensure_silver_layer
from larder.plans.views import Views
from larder.sources.warehouse import GOLD, REPORTS, SILVER, Warehouse
from larder.workspace import materialize

BASKET_TABLES = ("product_pairs", "association_rules")
# Default search terms to generate recommendations for.
SEARCH_TERMS = ("Banana", "Organic Strawberries", "Organic Baby Spinach")


def mine_baskets(
    warehouse: Warehouse,
    min_support: float = MIN_PAIR_SUPPORT,
    bounds: rules.RuleBounds = rules.ACTIONABLE_BOUNDS,
) -> DataFrame:
    """Overwrite the pair and rule tables and their reports from the stored silver layer."""
    lines = warehouse.read(SILVER, "order_products_enriched")
    products = warehouse.read(SILVER, "products_enriched")
    pair_counts = frequent_pairs(baskets.item_sets(lines), min_support)
    rule_metrics = materialize(
        rules.with_names(rules.compute_rule_metrics(pair_counts), products)
    )
    tables = (
        rule_metrics.select(*rules.PAIR_COLUMNS),
        rules.filter_rules(rule_metrics, bounds),
    )
    pairs, strong_rules = warehouse.store_all(
        GOLD, dict(zip(BASKET_TABLES, tables, strict=True))
    )
    reports = {
        "basket_sizes": baskets.size_distribution(baskets.basket_sizes(lines)),
        "basket_multi_item_share": baskets.multi_line_share(
            baskets.basket_sizes(lines)
        ),
        "top_pairs": rank_top_pairs(pairs),
        "rule_summary": rules.summarise_rules(strong_rules, pairs),
    }
    warehouse.store_all(REPORTS, reports)
    return strong_rules


def actionable_rules(views: Views) -> DataFrame:
    """Mine actionable rules from the lower product id to the higher, without product names."""
    return rules.filter_rules(
        rules.compute_rule_metrics(frequent_pairs(views.baskets()))
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: float = MIN_PAIR_SUPPORT,
    min_confidence: float = rules.ACTIONABLE_BOUNDS.min_confidence,
    min_lift: float = rules.ACTIONABLE_BOUNDS.min_lift,
) -> DataFrame:
    """Write the frequent pairs and the rules that meet the thresholds, and return the rules.

    The lower product id is the antecedent and the higher is the consequent. Support is the fraction
    of baskets with both products, confidence is the fraction of the antecedent's baskets that also
    contain the consequent, and lift is confidence divided by the consequent's support.
    """
    bounds = rules.RuleBounds(min_confidence, min_lift)
    return mine_baskets(
        ensure_silver_layer(spark, data_dir, output), min_support, bounds
    )


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rule count, mean metrics and percentage of frequent pairs kept as rules."""
    rule_metrics = materialize(
        rules.compute_rule_metrics(frequent_pairs(Views(spark, data_dir).baskets()))
    )
    return rules.summarise_rules(rules.filter_rules(rule_metrics), rule_metrics)


def rules_both_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules in both directions, so that recommendations do not depend on product id order."""
    views = Views(spark, data_dir)
    return rules.with_names(
        _mine_bidirectional_rules(views.baskets()), views.products()
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules with each customer's last order held out, and evaluate them on the holdout."""
    views = Views(spark, data_dir)
    item_sets = baskets.item_sets(views.catalogued_lines())
    carts = materialize(
        join_aggregates_to_orders(
            item_sets, mark_last_orders(views.orders()), ["is_last"]
        )
    )
    mined_rules = materialize(
        _mine_bidirectional_rules(carts.filter(~F.col("is_last")))
    )
    return rules.backtest_rules(mined_rules, carts.filter("is_last"))


def rule_recommendations(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Return the top five recommendations by lift for product names matching each search term."""
    views = Views(spark, data_dir)
    named_rules = rules.with_names(actionable_rules(views), views.products())
    return rules.recommend_for_terms(named_rules, terms)


def merchandising_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist the top rules by lift and confidence, and for bundles, placement and cross-sell."""
    views = Views(spark, data_dir)
    return rules.build_shortlists(
        rules.with_names(actionable_rules(views), views.products())
    )


def cart_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five additional products per basket, each with its rule's antecedent."""
    carts = materialize(Views(spark, data_dir).baskets())
    return rules.recommend_cart_additions(carts, _mine_bidirectional_rules(carts))


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules within each RFM segment, so that campaigns can target what its customers buy."""
    views = Views(spark, data_dir)
    segments = views.rfm().select("user_id", "rfm_segment")
    orders = join_dimension(
        views.orders().select("order_id", "user_id"), segments, "user_id"
    )
    item_sets = join_aggregates_to_orders(
        baskets.item_sets(views.catalogued_lines()), orders, ["rfm_segment"]
    )
    pairs = frequent_pairs(item_sets, by=["rfm_segment"])
    return rules.filter_rules(
        rules.compute_rule_metrics(pairs, keep=["rfm_segment", "baskets"])
    ).select(
        "rfm_segment",
        *rules.PRODUCT_IDS.values(),
        F.col("baskets").alias("segment_baskets"),
        "pair_count",
        "support",
        "confidence_a_to_b",
        "lift",
    )


def multi_product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules with two or more antecedent products and a single consequent."""
    return itemsets.generate_multi_item_rules(
        itemsets.mine_itemsets(Views(spark, data_dir).baskets())
    )


def _mine_bidirectional_rules(item_sets: DataFrame) -> DataFrame:
    return rules.filter_rules(
        rules.compute_rule_metrics(rules.symmetrize_pairs(frequent_pairs(item_sets)))
    )
