"""Pairwise association rules, and the recommendations and shortlists derived from them.

Metrics are stored as doubles, but thresholds and rankings use exact ratios of the counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.ratios import Ratio, percent, wide
from larder.operators.baskets import item_support, filter_basket_items
from larder.operators.joins import join_dimension, with_totals
from larder.operators.pairs import count_pairs
from larder.operators.ranking import with_row_number, top_k

PRODUCT_IDS = {"item_a": "product_a_id", "item_b": "product_b_id"}
PAIR_COLUMNS = (
    "product_a_id",
    "product_a",
    "product_b_id",
    "product_b",
    "pair_count",
    "support",
)


@dataclass(frozen=True)
class RuleBounds:
    """Inclusive bounds on a rule's metrics."""

    min_confidence: float = 0
    min_lift: float = 0
    max_confidence: float = 1

    def admits(self, confidence: Ratio, lift: Ratio) -> Column:
        """Return whether a rule's confidence and lift are within the bounds."""
        confidence_in_range = confidence.at_least(
            self.min_confidence
        ) & confidence.at_most(self.max_confidence)
        return confidence_in_range & lift.at_least(self.min_lift)


@dataclass(frozen=True)
class Shortlist:
    """Configuration for selecting the top `length` rules by `measure` within `bounds`."""

    measure: str
    length: int
    bounds: RuleBounds = RuleBounds()


ACTIONABLE_BOUNDS = RuleBounds(min_confidence=0.2, min_lift=1.5)
SHORTLISTS = {
    "top_lift": Shortlist("lift", 20),
    "top_confidence": Shortlist("confidence", 20),
    "bundles": Shortlist("confidence", 10, RuleBounds(min_confidence=0.3, min_lift=2)),
    "placement": Shortlist("support", 10),
    "cross_sell": Shortlist(
        "lift", 5, RuleBounds(0.25, min_lift=2, max_confidence=0.4)
    ),
}


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row of `frequent_pairs` in both directions, (a, b) and (b, a)."""

    def build_directed_pair(first: str, second: str) -> Column:
        return F.struct(
            *[
                F.col(f"{field}_{first}").alias(f"{field}_a")
                for field in ("item", "count")
            ],
            *[
                F.col(f"{field}_{second}").alias(f"{field}_b")
                for field in ("item", "count")
            ],
        )

    shared_cols = pairs.drop("item_a", "item_b", "count_a", "count_b").columns
    return pairs.select(
        *shared_cols,
        F.inline(F.array(build_directed_pair("a", "b"), build_directed_pair("b", "a"))),
    )


def compute_rule_metrics(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute support, confidence and lift of the rule a -> b for each row of `frequent_pairs`."""
    confidence = F.col("pair_count") / F.col("count_a")
    support_b = F.col("count_b") / F.col("baskets")
    return pairs.withColumnsRenamed(PRODUCT_IDS).select(
        *keep,
        *PRODUCT_IDS.values(),
        "pair_count",
        (F.col("pair_count") / F.col("baskets")).alias("support"),
        F.col("count_a").alias("product_a_count"),
        (F.col("count_a") / F.col("baskets")).alias("product_a_support"),
        confidence.alias("confidence_a_to_b"),
        support_b.alias("product_b_support"),
        (confidence / support_b).alias("lift"),
    )


def exact_metric_ratios() -> dict[str, Ratio]:
    """Return a rule's support, confidence and lift as exact ratios of counts.

    The two counts that a rule table does not store are recovered from its support columns, which
    is exact for fewer than 10**15 baskets.
    """
    total_baskets = F.rint(F.col("pair_count") / F.col("support")).cast("long")
    count_b = F.rint(F.col("product_b_support") * total_baskets).cast("long")
    return {
        "support": Ratio("pair_count", total_baskets),
        "confidence": Ratio("pair_count", "product_a_count"),
        "lift": Ratio(
            wide("pair_count") * total_baskets, wide("product_a_count") * count_b
        ),
    }


def filter_rules(rules: DataFrame, bounds: RuleBounds = ACTIONABLE_BOUNDS) -> DataFrame:
    """Return the rules whose confidence and lift are within `bounds`."""
    metrics = exact_metric_ratios()
    return rules.filter(bounds.admits(metrics["confidence"], metrics["lift"]))


def with_names(
    pairs: DataFrame, dimension: DataFrame, entity: str = "product"
) -> DataFrame:
    """Look up `<entity>_name` by `<entity>_id` for both `<entity>_a_id` and `<entity>_b_id`."""
    sides = [f"{entity}_a", f"{entity}_b"]
    for side in sides:
        name_lookup = dimension.select(f"{entity}_id", f"{entity}_name").toDF(
            f"{side}_id", side
        )
        pairs = join_dimension(pairs, name_lookup, f"{side}_id", how="left")
    entity_cols = [column for side in sides for column in (f"{side}_id", side)]
    return pairs.select(*entity_cols, *pairs.drop(*entity_cols).columns)


def summarise_rules(rules: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row with the rule count, mean metrics and percentage of pairs kept as rules."""
    rule_stats = rules.agg(
        F.count("*").alias("rule_count"),
        F.avg("confidence_a_to_b").alias("avg_confidence"),
        F.avg("lift").alias("avg_lift"),
        F.avg("support").alias("avg_support"),
    )
    summary = with_totals(rule_stats, pairs.agg(F.count("*").alias("frequent_pairs")))
    return summary.withColumn("kept_pct", percent("rule_count", "frequent_pairs"))


def backtest_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Compare each rule's confidence and lift with the values observed in holdout `baskets`.

    `chances` counts the baskets with the antecedent; `attached` counts those with both products.
    """
    antecedent, consequent = PRODUCT_IDS.values()
    rule_items = rules.select(
        F.explode(F.array(antecedent, consequent)).alias("item")
    ).distinct()
    pair_counts = count_pairs(filter_basket_items(baskets, rule_items)).toDF(
        "lower", "higher", "attached"
    )
    item_counts = item_support(baskets)
    counts_a = item_counts.select("item", "item_count").toDF(antecedent, "chances")
    support_b = item_counts.select("item", F.col("item_count") / F.col("baskets")).toDF(
        consequent, "share_b"
    )
    attach_rate = F.try_divide("attached", "chances")
    return (
        rules.withColumns(
            {
                "lower": F.least(antecedent, consequent),
                "higher": F.greatest(antecedent, consequent),
            }
        )
        .join(pair_counts, ["lower", "higher"], "left")
        .join(counts_a, antecedent, "left")
        .join(support_b, consequent, "left")
        .fillna(0, ["chances", "attached"])
        .select(
            antecedent,
            consequent,
            "confidence_a_to_b",
            "lift",
            "chances",
            "attached",
            attach_rate.alias("attach_rate"),
            (attach_rate / F.col("share_b")).alias("observed_lift"),
        )
    )


def recommend_for_terms(
    rules: DataFrame, terms: Sequence[str], k: int = 5
) -> DataFrame:
    """For each search term, return the top `k` rules by lift whose antecedent name contains it."""
    matched_terms = F.filter(
        F.lit(sorted(set(terms))), lambda term: F.col("product_a").contains(term)
    )
    order_by = [exact_metric_ratios()["lift"].sort_key().desc(), *PRODUCT_IDS.values()]
    top_rules = top_k(
        rules.withColumn("term", F.explode(matched_terms)),
        order_by,
        k,
        "rec_rank",
        by=["term"],
    )
    return top_rules.select(
        "term",
        "rec_rank",
        *PRODUCT_IDS.values(),
        "product_b",
        "confidence_a_to_b",
        "lift",
    )


def build_shortlists(
    rules: DataFrame, shortlists: Mapping[str, Shortlist] = SHORTLISTS
) -> DataFrame:
    """Build all shortlists in one pass over the rules, breaking ties by ascending product ids."""
    metrics = exact_metric_ratios()
    entries = [
        F.struct(
            F.lit(name).alias("list_name"),
            F.lit(shortlist.length).alias("length"),
            shortlist.bounds.admits(metrics["confidence"], metrics["lift"]).alias(
                "admitted"
            ),
            metrics[shortlist.measure].sort_key().alias("merit"),
        )
        for name, shortlist in shortlists.items()
    ]
    candidates = rules.select("*", F.inline(F.array(*entries))).filter("admitted")
    max_length = max(shortlist.length for shortlist in shortlists.values())
    order_by = [F.desc("merit"), *PRODUCT_IDS.values()]
    ranked = top_k(candidates, order_by, max_length, "list_rank", by=["list_name"])
    return ranked.filter(F.col("list_rank") <= F.col("length")).select(
        "list_name",
        "list_rank",
        *PAIR_COLUMNS[:4],
        "support",
        "confidence_a_to_b",
        "lift",
    )


def recommend_cart_additions(
    baskets: DataFrame, rules: DataFrame, k: int = 5
) -> DataFrame:
    """For each order, recommend the top `k` products by lift that are not already in the cart.

    Rules are ranked once up front, so the work per order line is an integer minimum. Each
    consequent also maps to itself with sentinel rank 0, which outranks every rule and marks the
    product as already in the cart. This avoids an anti-join against all order lines.
    """
    rules = rules.withColumn("merit", exact_metric_ratios()["lift"].sort_key())
    ranked_rules = with_row_number(
        rules, [F.desc("merit"), "product_b_id", "product_a_id"], "rule_no"
    )
    rule_lookup = ranked_rules.select("product_a_id", "product_b_id", "rule_no")
    self_pairs = ranked_rules.select(
        F.col("product_b_id").alias("product_a_id"), "product_b_id"
    ).distinct()
    rule_lookup = rule_lookup.unionByName(self_pairs.withColumn("rule_no", F.lit(0)))
    candidates = (
        baskets.select("order_id", F.explode("items").alias("product_a_id"))
        .join(rule_lookup, "product_a_id")
        .groupBy("order_id", "product_b_id")
        .agg(F.min("rule_no").alias("rule_no"))
        .filter(F.col("rule_no") > 0)
        .select("order_id", "rule_no")
    )
    top_rules = top_k(candidates, ["rule_no"], k, "rec_rank", by=["order_id"])
    return join_dimension(top_rules, ranked_rules, "rule_no").select(
        "order_id",
        "rec_rank",
        F.col("product_b_id").alias("product_id"),
        F.col("product_a_id").alias("because_of_id"),
        "confidence_a_to_b",
        "lift",
    )
