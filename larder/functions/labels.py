"""Thresholds and expressions that bucket metrics into business labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum order count for each activity level.
ACTIVITY_LEVELS = {"VERY_ACTIVE": 20, "ACTIVE": 10, "MODERATE": 5}
# End hour (exclusive) of each daypart.
DAYPARTS = {"MORNING": 10, "AFTERNOON": 17}
FIRST_WEEKEND_DAY = 5
# Minimum ROC AUC for each model grade.
MODEL_GRADES = {"EXCELLENT": 0.85, "GOOD": 0.75, "FAIR": 0.65}
MIN_ACCURACY = 0.7
# Segments whose customers have not ordered for over three weeks.
AT_RISK_SEGMENTS = ("HIBERNATING", "AT_RISK", "NEED_ATTENTION")


@dataclass(frozen=True)
class RfmCutoffs:
    """Inclusive thresholds for scores 5, 4, 3 and 2 per RFM dimension; anything else scores 1."""

    max_recency_days: Sequence[float] = (7, 14, 21, 30)
    min_orders: Sequence[float] = (50, 30, 15, 5)
    min_basket_size: Sequence[float] = (20, 15, 10, 5)


STANDARD_CUTOFFS = RfmCutoffs()


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def activity_level(total_orders: Column) -> Column:
    """Map a customer's order count to an activity level."""
    return first_match(
        ((total_orders >= n, name) for name, n in ACTIVITY_LEVELS.items()), "LOW"
    )


def daypart(hour: Column) -> Column:
    """Map an hour of the day, or an average hour, to its daypart."""
    return first_match(
        ((hour < end, name) for name, end in DAYPARTS.items()), "EVENING"
    )


def day_type(day_of_week: Column) -> Column:
    """Label a day-of-week number, or an average of them, as weekday or weekend."""
    return F.when(day_of_week < FIRST_WEEKEND_DAY, "WEEKDAY").otherwise("WEEKEND")


def rfm_score(conditions: Iterable[Column]) -> Column:
    """Return 5 if the first (strictest) condition is met, 4 for the second, and so on down to 1."""
    return first_match(zip(conditions, (5, 4, 3, 2), strict=True), 1)


def rfm_segment(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Assign one of seven segments, first by recency and then by frequency and monetary score."""
    recent_segment = first_match(
        [((frequency >= 4) & (monetary >= 4), "CHAMPIONS"), (frequency >= 3, "LOYAL")],
        "PROMISING",
    )
    lapsed_segment = first_match(
        [(frequency >= 4, "AT_RISK"), (frequency == 3, "NEED_ATTENTION")], "HIBERNATING"
    )
    return first_match(
        [(recency >= 4, recent_segment), (recency <= 2, lapsed_segment)], "POTENTIAL"
    )


def model_grade(auc: Column) -> Column:
    """Grade a model by its ROC AUC, returning null if the AUC is null."""
    default = F.when(auc.isNotNull(), "NEEDS IMPROVEMENT")
    return first_match(
        ((auc >= min_auc, name) for name, min_auc in MODEL_GRADES.items()), default
    )


def quality_gate(accuracy: Column) -> Column:
    """Label a model by whether it exceeds `MIN_ACCURACY`, returning null if accuracy is null."""
    return F.when(accuracy > MIN_ACCURACY, "GOOD").when(
        accuracy.isNotNull(), "NEEDS TUNING"
    )
