"""Exact comparison and sorting of count ratios.

A lift of exactly 1.5 can evaluate to 1.4999999999999998 in floating point, and a product of two
counts can overflow 64 bits, so thresholds and rankings use 38-digit integers instead.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sixty decimal places distinguish any two ratios whose denominators have up to 26 digits.
_DIGIT_GROUP = 10**12
_DIGIT_GROUPS = 5


def wide(count: Column | str | int) -> Column:
    """Cast a count to decimal(38, 0) so that multiplying two counts cannot overflow."""
    return (F.col(count) if isinstance(count, str) else F.lit(count)).cast(
        "decimal(38, 0)"
    )


def as_fraction(value: float | Fraction) -> Fraction:
    """Convert a value to an exact fraction as written: 0.2 is 1/5, not the nearest double."""
    return Fraction(str(value))


def min_count_for_fraction(fraction: float | Fraction, total: int) -> int:
    """Return the smallest count that is at least the given fraction of `total`."""
    return math.ceil(as_fraction(fraction) * total)


class Ratio(NamedTuple):
    """An exact ratio of a non-negative integer to a positive integer."""

    numerator: Column | str
    denominator: Column | str | int

    def at_least(self, threshold: float | Fraction) -> Column:
        """Check whether the ratio is greater than or equal to `threshold`."""
        left, right = self._cross_multiplied(threshold)
        return left >= right

    def at_most(self, threshold: float | Fraction) -> Column:
        """Check whether the ratio is less than or equal to `threshold`."""
        left, right = self._cross_multiplied(threshold)
        return left <= right

    def floor(self) -> Column:
        """Return the integer part as a bigint."""
        return F.call_function("div", wide(self.numerator), wide(self.denominator))

    def sort_key(self) -> Column:
        """Return the decimal expansion as an array of digit groups; equal ratios get equal keys."""
        denominator = wide(self.denominator)
        dividend = wide(self.numerator)
        digit_groups = [self.floor()]
        for _ in range(_DIGIT_GROUPS):
            dividend = dividend % denominator * _DIGIT_GROUP
            digit_groups.append(Ratio(dividend, denominator).floor())
        return F.array(*digit_groups)

    def _cross_multiplied(self, threshold: float | Fraction) -> tuple[Column, Column]:
        exact = as_fraction(threshold)
        return (
            wide(self.numerator) * exact.denominator,
            wide(self.denominator) * exact.numerator,
        )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide((F.col(part) if isinstance(part, str) else part) * 100.0, total)
