"""Order validation rules shared by batch cleaning, merges and streaming jobs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUIRED_ORDER_COLUMNS = ("order_id", "user_id", "order_number")
# Inclusive bounds.
ORDER_RANGES = {"order_dow": (0, 6), "order_hour_of_day": (0, 23)}

CLEAN = "CLEAN"
MISSING_ID = "MISSING_ID"
OUT_OF_RANGE = "OUT_OF_RANGE"


def has_required_ids() -> Column:
    """Check that `order_id`, `user_id` and `order_number` are all non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in REQUIRED_ORDER_COLUMNS))


def is_in_range() -> Column:
    """Check that an order's day of week and hour are non-null and within range."""
    checks = (
        F.col(name).isNotNull() & F.col(name).between(low, high)
        for name, (low, high) in ORDER_RANGES.items()
    )
    return reduce(and_, checks)


def is_valid_order() -> Column:
    """Check that an order passes the required-id and range checks. The result is never null."""
    return has_required_ids() & is_in_range()


def quality_status() -> Column:
    """Return the status of the first failed check, or 'CLEAN' if the order passes both."""
    return (
        F.when(~has_required_ids(), MISSING_ID)
        .when(~is_in_range(), OUT_OF_RANGE)
        .otherwise(CLEAN)
    )


def fill_order_gap() -> Column:
    """Return days since the prior order, filling nulls (first orders, unknown gaps) with 0."""
    return F.coalesce("days_since_prior_order", F.lit(0.0))
