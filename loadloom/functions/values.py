"""Numeric column expressions for missing values, spike detection and change detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    isnan,
    lit,
    shiftright,
    size,
    try_divide,
    when,
)

# Relative tolerance for rounding error in floating-point sums.
FLOAT_TOLERANCE = 1e-12
# Relative tolerance within which a load counts as reaching the peak.
PEAK_TOLERANCE = 1e-9


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def is_measured(value: Column) -> Column:
    """Return whether a value is a valid measurement: finite and non-zero, since a failed sensor reports zero."""
    return is_finite(value) & (value != 0)


def measured(value: Column) -> Column:
    """Replace zero and non-finite values with null. Negative values are kept."""
    return when(is_measured(value), value)


def median_of_sorted(values: Column) -> Column:
    """Return the exact median of a sorted array, or null if empty. For an even length, average the middle two."""
    count = size(values)
    lower = get(values, shiftright(count - 1, 1))
    upper = get(values, shiftright(count, 1))
    return when(lower == upper, lower).otherwise((lower + upper) / 2)


def relative_deviation(value: Column, median: Column) -> Column:
    """Return the signed deviation as a fraction of the median, or null if the median is zero."""
    return try_divide(value - median, median)


def is_spike(value: Column, median: Column, threshold: float | Column) -> Column:
    """Return whether the absolute relative deviation exceeds ``threshold``. A zero median flags every non-null value."""
    exceeds_threshold = (median == 0) | (
        F.abs(relative_deviation(value, median)) > threshold
    )
    return value.isNotNull() & coalesce(exceeds_threshold, lit(False))


def differs(old: Column, new: Column, tolerance: float = 0.0) -> Column:
    """Return whether a value changed by more than ``tolerance``. Null differs from every number."""
    return ~old.eqNullSafe(new) & coalesce(F.abs(new - old) > tolerance, lit(True))


def interpolate_linear(
    x: Column, x0: Column, y0: Column, x1: Column, y1: Column
) -> Column:
    """Linearly interpolate the value at ``x`` from the points (x0, y0) and (x1, y1)."""
    return try_divide(y1 - y0, x1 - x0) * (x - x0) + y0


def ratio_to_positive(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def is_flat(min_value: Column, max_value: Column) -> Column:
    """Return whether the minimum and maximum of averaged values are equal within floating-point tolerance."""
    return max_value - min_value <= FLOAT_TOLERANCE * F.abs(max_value)


def reaches_peak(value: Column, peak: Column) -> Column:
    return peak - value <= PEAK_TOLERANCE * F.abs(peak)
