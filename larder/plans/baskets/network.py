"""Product graph analysis: connected components, centrality and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators.graph import describe_components, weighted_pagerank
from larder.operators.rules import PRODUCT_IDS
from larder.operators.similarity import find_similar_products
from larder.plans.baskets.associations import actionable_rules
from larder.plans.baskets.contents import pair_counts
from larder.plans.views import Views


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the association rule graph, as candidates for variety packs."""
    edges = actionable_rules(Views(spark, data_dir)).select(*PRODUCT_IDS.values())
    return describe_components(edges.toDF("a", "b")).toDF(
        "product_id", "family_id", "family_size", "family_rules", "linked_products"
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph, to pick key products for promotions."""
    ranks = weighted_pagerank(pair_counts(spark, data_dir).toDF("a", "b", "weight"))
    return ranks.toDF("product_id", "neighbours", "strength", "centrality")


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products bought by largely the same customers, for 'customers also bought' lists."""
    return find_similar_products(Views(spark, data_dir).lines()).withColumnsRenamed(
        PRODUCT_IDS
    )
