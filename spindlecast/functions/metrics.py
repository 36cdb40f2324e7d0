"""Arithmetic on metrics. Missing values are always null, and no expression returns NaN or raises an error."""

from spindlecast.smart import MISSING_FILL_VALUE


def is_finite(value: str) -> str:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return f"(abs({value}) < double('inf'))"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def or_missing(value: str) -> str:
    """Cast to double and fill nulls with `MISSING_FILL_VALUE` for use as a model input."""
    return f"coalesce(double({value}), {MISSING_FILL_VALUE}D)"


def change_rate(value: str, previous: str, cap: float | None = 1.0) -> str:
    """Return the absolute relative change from `previous`, capped at `cap`, or null if `previous` is zero."""
    rate = f"abs(try_divide({value} - {previous}, {previous}))"
    # `least` skips nulls, so on its own it would turn a missing rate into the cap.
    return (
        rate
        if cap is None
        else f"if({previous} != 0 AND {value} IS NOT NULL, least({rate}, {cap}D), NULL)"
    )


def sample_std(value: str) -> str:
    """Compute the sample standard deviation, forcing 0 for equal values since merging partial moments is inexact."""
    return f"if(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"
