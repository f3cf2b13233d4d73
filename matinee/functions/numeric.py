"""Numeric expressions shared by models and metrics."""

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared at 9 decimal places, so that floating-point summation order cannot break a tie.
COMPARISON_SCALE = 1e9

# Ranges and differences up to this tolerance are treated as floating-point noise.
EPSILON = 1e-12

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class RatingScale:
    """A rating range with inclusive lower and upper bounds."""

    low: float
    high: float

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(f"a rating scale must rise, got {self.low} to {self.high}")

    def contains(self, value: Column) -> Column:
        """Check whether a value is within the bounds; false for NaN."""
        return value.between(self.low, self.high)

    def clip(self, value: Column) -> Column:
        """Clamp a value to the bounds of the scale."""
        return F.least(F.greatest(value, F.lit(self.low)), F.lit(self.high))


VALID_RATING_SCALE = RatingScale(0.0, 5.0)
PREDICTED_RATING_SCALE = RatingScale(0.5, 5.0)


def array_literal(values: list, element_type: str) -> Column:
    """Build a constant array from a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def score_sort_key(score: Column | str) -> Column:
    """Return a sort key that is equal for scores that match when rounded to 9 decimal places."""
    return F.rint(
        (F.col(score) if isinstance(score, str) else score) * COMPARISON_SCALE
    )


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark sorts above infinity)."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def stable_sum(value: Column) -> Column:
    """Compute an aggregate sum whose last digits do not depend on row order.

    The high-order bits of the values are summed exactly, and the rounding error from the small remainders
    stays far below the last digit of the total.
    """
    high_part = F.rint(value * 2**12) / 2**12
    return F.sum(high_part) + F.sum(value - high_part)


def stable_mean(value: Column) -> Column:
    """Compute the mean using :func:`stable_sum`; null if there are no non-null values."""
    return F.try_divide(stable_sum(value), F.count(value))


def min_max_scale(value: Column, low: Column, high: Column, constant: float) -> Column:
    """Scale a value from ``[low, high]`` to [0, 1]; return ``constant`` if the bounds are effectively equal."""
    return F.when(high - low > EPSILON, (value - low) / (high - low)).otherwise(
        constant
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two array columns; null if either is null."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def utc_date(unix_seconds: Column) -> Column:
    """Convert a Unix timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(unix_seconds / SECONDS_PER_DAY).cast("int"))


def deterministic_uniform(seed: int, salt: str, *keys: str) -> Column:
    """Return a uniform value in [0, 1) by hashing the seed, salt and key columns.

    Unlike ``rand()``, the result is stable across repartitioning and task retries. Different salts
    give independent draws.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), 11) / float(
        2**53
    )
