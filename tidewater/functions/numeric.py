"""Numeric column expressions with null-safe edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so aggregates skip it instead of being poisoned."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def as_rate(col: Column | str) -> Column:
    """A boolean or 0/1 column as a double, so its mean is a rate."""
    return _c(col).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when den is zero or either side is null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def log1p_safe(col: Column | str) -> Column:
    """ln(1 + x) for x > -1, null otherwise."""
    c = _c(col).cast("double")
    return F.when(c > -1, F.log1p(c))


def bias_corrected_skewness(n: Column, g1: Column) -> Column:
    """Sample skewness g1 * sqrt(n(n-1)) / (n-2); null below 3 values."""
    nd = n.cast("double")
    return F.when(n >= 3, g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))


def bias_corrected_kurtosis(n: Column, g2: Column) -> Column:
    """Excess kurtosis ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)); null below 4 values."""
    nd = n.cast("double")
    return F.when(n >= 4, ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))


def round_half_even(col: Column | str, places: int) -> Column:
    return F.bround(_c(col).cast("double"), places)


def percent_of(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """100 * part / total rounded half to even; null when total is zero."""
    return F.bround(F.try_divide(_c(part).cast("double"), _c(total).cast("double")) * 100, places)
