"""Jaccard similarity of products' buyer sets, using MinHash locality-sensitive hashing (LSH).

Pairing each customer's products would be quadratic. Instead, each product's buyers are reduced to
a MinHash signature (Broder, 1997), products that match in several two-value bands become
candidates, and shared buyers are counted exactly for candidates only. All buyers are hashed; the
minima are partially aggregated before the shuffle, so best sellers do not cause skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ratios import Ratio
from larder.operators.joins import join_dimension
from larder.operators.pairs import count_pairs
from larder.workspace import materialize

MIN_JACCARD = 0.2
MIN_BUYERS = 5

# Products with similarity s match in a two-value band with probability s * s. The band count gives
# a pair at the threshold ten expected matches, and about a 1% chance of fewer than four.
EXPECTED_BAND_MATCHES = 10
MIN_BAND_MATCHES = 4
# Keeps each aggregate narrow enough for whole-stage code generation.
BANDS_PER_GROUP = 16
_WORD_BITS = 6


def find_similar_products(
    lines: DataFrame, min_jaccard: float = MIN_JACCARD, min_buyers: int = MIN_BUYERS
) -> DataFrame:
    """Return pairs `item_a` < `item_b` with their exact `shared_users` and `jaccard` similarity.

    Every returned pair meets `min_jaccard`. The false negative rate is up to 2% at the threshold
    and negligible above it.
    """
    buyers = materialize(lines.select("product_id", "user_id").distinct())
    buyer_counts = buyers.groupBy("product_id").agg(F.count("*").alias("buyers"))
    buyer_counts = materialize(buyer_counts.filter(F.col("buyers") >= min_buyers))

    eligible = join_dimension(buyers, buyer_counts, "product_id", how="left_semi")
    candidates = _find_candidate_pairs(eligible, min_jaccard)
    for side in "ab":
        candidates = join_dimension(
            candidates,
            buyer_counts.toDF(f"item_{side}", f"buyers_{side}"),
            f"item_{side}",
        )
    min_size = F.least("buyers_a", "buyers_b")
    max_size = F.greatest("buyers_a", "buyers_b")
    candidates = materialize(
        candidates.filter(Ratio(min_size, max_size).at_least(min_jaccard))
    )

    union_size = F.col("buyers_a") + F.col("buyers_b") - F.col("shared_users")
    similar_pairs = _with_shared_buyers(candidates, buyers).filter(
        Ratio("shared_users", union_size).at_least(min_jaccard)
    )
    jaccard = (F.col("shared_users") / union_size).alias("jaccard")
    return similar_pairs.select("item_a", "item_b", "shared_users", jaccard)


def _find_candidate_pairs(buyers: DataFrame, min_jaccard: float) -> DataFrame:
    """Return product pairs whose MinHash signatures match in at least `MIN_BAND_MATCHES` bands."""
    num_groups = math.ceil(EXPECTED_BAND_MATCHES / min_jaccard**2 / BANDS_PER_GROUP)
    seeded = buyers.withColumn(
        "group", F.explode(F.sequence(F.lit(1), F.lit(num_groups)))
    ).select("product_id", "group", F.xxhash64("user_id", "group").alias("seed"))
    minhashes = [
        F.min(F.xxhash64(F.lit(index), "seed")) for index in range(2 * BANDS_PER_GROUP)
    ]
    band_hashes = [
        F.xxhash64(*minhashes[2 * band : 2 * band + 2])
        for band in range(BANDS_PER_GROUP)
    ]
    buckets = (
        seeded.groupBy("product_id", "group")
        .agg(F.array(*band_hashes).alias("bands"))
        .select("product_id", F.explode("bands").alias("band"))
        .groupBy("band")
        .agg(F.sort_array(F.collect_list("product_id")).alias("items"))
    )
    candidates = count_pairs(buckets).filter(F.col("pair_count") >= MIN_BAND_MATCHES)
    return candidates.select("item_a", "item_b")


def _with_shared_buyers(candidates: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add `shared_users` by intersecting buyer bitmaps of 64 user ids per word.

    The words of the product with fewer buyers are looked up in the other product's bitmap.
    """
    bit_offset = F.col("user_id").bitwiseAND(2**_WORD_BITS - 1).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    candidate_ids = candidates.select(
        F.explode(F.array("item_a", "item_b")).alias("product_id")
    )
    buyers = join_dimension(
        buyers, candidate_ids.distinct(), "product_id", how="left_semi"
    )
    bitmaps = buyers.groupBy("product_id", F.shiftright("user_id", _WORD_BITS)).agg(
        F.bit_or(bit_mask)
    )

    pair = F.array("item_a", "item_b")
    pair = F.when(F.col("buyers_a") <= F.col("buyers_b"), pair).otherwise(
        F.reverse(pair)
    )
    ordered_pairs = candidates.select(pair[0].alias("rarer"), pair[1].alias("commoner"))
    probe_words = join_dimension(
        bitmaps.toDF("rarer", "word", "bits"), ordered_pairs, "rarer"
    )
    matched_words = join_dimension(
        probe_words, bitmaps.toDF("commoner", "word", "other_bits"), "commoner", "word"
    )
    per_pair = matched_words.groupBy(
        F.least("rarer", "commoner"), F.greatest("rarer", "commoner")
    )
    shared_counts = per_pair.agg(
        F.sum(F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits"))))
    )
    return candidates.join(
        shared_counts.toDF("item_a", "item_b", "shared_users"), ["item_a", "item_b"]
    )
