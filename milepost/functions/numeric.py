"""Division, rounding and binning helpers that behave the same with ANSI mode on or off."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for treating a standard deviation as zero, allowing for floating-point error.
FLAT_DEVIATION = 1e-6

# Digits beyond this many decimal places are floating-point error that depends on summation order.
_SIGNIFICANT_PLACES = 12
_BIGINT_DECIMAL_TYPE = "decimal(20, 0)"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return F.nanvl(value, F.lit(None))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def unbounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning signed infinity for nonzero / 0 and null for 0 / 0."""
    signed_inf = F.signum(numerator) * math.inf
    quotient = F.when(denominator == 0, signed_inf).otherwise(
        F.try_divide(numerator, denominator)
    )
    return nan_to_null(quotient)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """Divide two integer columns using decimal arithmetic, rounding half away from zero."""
    quotient = F.try_divide(
        numerator.cast(_BIGINT_DECIMAL_TYPE), denominator.cast(_BIGINT_DECIMAL_TYPE)
    )
    return F.round(quotient, decimals).cast("double")


def round_half_up(value: Column, decimals: int = 2) -> Column:
    """Round half away from zero, even if floating-point error left a value just short of a tie."""
    return F.round(F.round(value, _SIGNIFICANT_PLACES), decimals)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even as NumPy does: scale, round to an integer, then scale back."""
    scale = 10**decimals
    return F.rint(value * scale) / scale


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def interpolate(low: Column, high: Column, position: Column) -> Column:
    """Linearly interpolate between adjacent values using the fractional part of ``position``."""
    return low + (high - low) * (position - F.floor(position))


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Return a linearly interpolated quantile of a sorted array, or null if the array is empty."""
    position = (F.size(values) - 1) * quantile
    low = F.get(values, F.floor(position).cast("int"))
    high = F.get(values, F.ceil(position).cast("int"))
    return interpolate(low, high, position)


def label_by_thresholds(
    value: Column,
    thresholds: Sequence[float],
    labels: Sequence[str],
    *,
    strict: bool = False
) -> Column:
    """Return the label for the first of the descending ``thresholds`` that ``value`` meets.

    ``labels`` must have one extra entry at the end, used for lower values and nulls.
    If ``strict`` is true, values are compared with ``>`` instead of ``>=``.
    """
    *threshold_labels, default_label = labels
    cases = [
        F.when(value > threshold if strict else value >= threshold, label)
        for threshold, label in zip(thresholds, threshold_labels, strict=True)
    ]
    return F.coalesce(*cases, F.lit(default_label))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))
