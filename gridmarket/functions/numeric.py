"""Arithmetic and statistical column expressions."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from gridmarket.functions.columns import as_column


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison covers both.
    return F.abs(value) < math.inf


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving other values unchanged."""
    return F.nanvl(value, F.lit(None).cast("double"))


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def ceil_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division of a non-negative number, rounding up."""
    return int_div(as_column(dividend) + (divisor - 1), divisor)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def array_median(sorted_values: Column | str) -> Column:
    """Return the median of a sorted array, averaging the two middle values if its length is even."""
    size = F.size(sorted_values)
    lower, upper = (
        F.get(sorted_values, F.shiftright(index, 1)) for index in (size - 1, size)
    )
    return (lower + upper) / 2


def trimmed_mean(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Compute the mean of a group or ``window``, dropping one minimum and one maximum given at least three values."""
    stats = [agg_func(value) for agg_func in (F.count, F.sum, F.min, F.max)]
    return _trimmed_mean_from_stats(
        *(stat if window is None else stat.over(window) for stat in stats)
    )


def row_trimmed_mean(*col_names: str) -> Column:
    """Compute a row-wise ``trimmed_mean`` across two or more columns, ignoring nulls."""
    count = sum(F.isnotnull(name).cast("int") for name in col_names)
    total = sum(F.coalesce(name, F.lit(0.0)) for name in col_names)
    return _trimmed_mean_from_stats(
        count, total, F.least(*col_names), F.greatest(*col_names)
    )


def _trimmed_mean_from_stats(
    count: Column, total: Column, min_value: Column, max_value: Column
) -> Column:
    return F.when(
        count > 2, F.try_divide(total - min_value - max_value, count - 2)
    ).otherwise((min_value + max_value) / 2)


def shrink_to_prior(
    estimates: Column | str, n_samples: Column | str, prior: Column, prior_strength: int
) -> Column:
    """Shrink an array of estimates towards a prior weighted as ``prior_strength`` samples.

    Falls back to the prior if the estimates are null.
    """
    weight = as_column(n_samples) / (as_column(n_samples) + prior_strength)
    return F.coalesce(
        F.zip_with(
            estimates,
            prior,
            lambda estimate, prior_value: weight * estimate
            + (1 - weight) * prior_value,
        ),
        prior,
    )


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values. This aggregate is exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute a group's Pearson correlation over rows where both values are non-null, or null if either is constant."""
    x, y = as_column(x), as_column(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def error_metrics(
    actual: Column | str = "actual", predicted: Column | str = "predicted"
) -> list[Column]:
    """Return ``mae``, ``rmse`` and ``mape`` (in percent) aggregates. Zero actuals are excluded from ``mape`` only."""
    error = as_column(predicted) - as_column(actual)
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (100 * F.avg(F.abs(F.try_divide(error, actual)))).alias("mape"),
    ]
