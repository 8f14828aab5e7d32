"""Tests that recommendation scores are aggregated without an extra shuffle."""

import re

from larder.ml import collaborative
from tests.helpers import create_df, get_executed_plan, sorted_rows


def test_candidate_scoring_shuffles_only_purchases(spark):
    purchases = [(1, 1, 1), (1, 2, 3)]
    neighbours = [(1, 2, 0.5), (1, 3, 0.00000025), (2, 3, 0.25)]
    candidates_df = collaborative._score_neighbour_candidates(
        create_df(
            spark, purchases, "user_id bigint, product_id bigint, baskets bigint"
        ),
        create_df(
            spark, neighbours, "anchor_id bigint, product_id bigint, affinity double"
        ),
        create_df(
            spark, [(1, 9, 0.5)], "user_id bigint, product_id bigint, reach double"
        ),
    )
    (shuffle_keys,) = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", get_executed_plan(candidates_df)
    )
    assert "product_id" not in shuffle_keys
    assert sorted_rows(candidates_df) == [
        (1, 3, 7_500_003, True),
        (1, 9, 500_000, False),
    ]
