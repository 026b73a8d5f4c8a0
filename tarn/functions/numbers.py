"""Safe ratios and aggregates that return null or zero where plain arithmetic would fail."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    shiftright,
    sort_array,
    sqrt,
    try_divide,
    when,
)

_ROUNDING_TOLERANCE = 1e-9


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100`` as a double; null if either is null or ``denominator`` is zero."""
    return try_divide(numerator, denominator) * 100


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return or_zero(F.sum(value))


def partial_mean_aggs(col_name: str) -> list[Column]:
    """Return partial sum and count aggregates, which ``mean_from_partials`` can roll up over any set of groups."""
    return [
        F.sum(col(col_name).cast("double")).alias(f"{col_name}_sum"),
        count(col_name).alias(f"{col_name}_count"),
    ]


def mean_from_partials(col_name: str) -> Column:
    return try_divide(F.sum(f"{col_name}_sum"), F.sum(f"{col_name}_count"))


def varies(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values."""
    return F.min(value) < F.max(value)


def correlation(covariance: Column, x_variance: Column, y_variance: Column) -> Column:
    """Compute the Pearson correlation from covariance and variances, treating rounding error near zero as zero."""
    coefficient = try_divide(covariance, sqrt(x_variance * y_variance))
    return when(F.abs(coefficient) < _ROUNDING_TOLERANCE, 0.0).otherwise(coefficient)


def median_of(values: Column) -> Column:
    """Return the exact median of a numeric array without nulls, or null if the array is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower, upper = (
        get(sorted_values, shiftright(position, 1)).cast("double")
        for position in (size - 1, size)
    )
    return (lower + upper) / 2


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp ``value`` to ``[min_value, max_value]``, preserving nulls."""
    return (
        when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )
