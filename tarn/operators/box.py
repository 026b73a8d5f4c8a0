"""Box plot statistics per group: quartiles, whiskers and outliers.

Quantile p of n sorted values lies at rank n * p + 0.5, interpolated between adjacent values. This is definition 5 of
Hyndman and Fan (1996), the usual one for box plots. Spark's exact ``percentile`` is avoided because it holds a whole
group in one buffer. Exact statistics are computed in two passes instead:

1. A quantile sketch gives a bracket (a lower and upper bound) for each quartile, and hence for both fences.
2. The values are counted into bins. Each distinct value inside a bracket gets its own bin, while all values between
   two brackets share one. Only the bins, a few per thousand values, are shuffled and ranked.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    raise_error,
    when,
)

from tarn.functions.names import column, columns
from tarn.functions.numbers import sum_or_zero
from tarn.operators.joins import broadcast_if_small, join_on_keys
from tarn.operators.ordered import with_running_totals
from tarn.operators.sketching import limit_sketch_tasks

Number = TypeVar("Number", float, Column)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# The sketch's rank error is at most n / accuracy. Each group's brackets extend to either side by the smallest margin
# that covers this error plus a few ranks of padding for rounding. The last margin covers all values.
_SKETCH_ACCURACY = 10_000
_MARGINS = (0.0002, 0.01, 1.0)
_RANK_PADDING = 4
_BRACKETS = (*QUARTILES, "low_fence", "high_fence")


def outlier_fences(q1: Number, q3: Number) -> tuple[Number, Number]:
    """Return the lower and upper Tukey fences, beyond which a value is an outlier."""
    scaled_iqr = IQR_MULTIPLIER * (q3 - q1)
    return q1 - scaled_iqr, q3 + scaled_iqr


def box_statistics(
    df: DataFrame, by: Sequence[str], value_col: str, exact: bool = True
) -> DataFrame:
    """Compute ``n``, the quartiles, both whiskers and ``outlier_count`` for each group with a non-null value.

    With ``exact=False``, the quartiles come directly from the sketch and no values are shuffled.
    Whiskers and outliers are always exact with respect to the returned quartiles.
    """
    values = _select_non_null_values(df, by, value_col)
    if exact:
        bins = _build_ranked_bins(values, by)
        quartiles = _exact_quartiles(bins, by)
    else:
        bins = values.withColumns(
            {"_size": lit(1), "_lowest": col("_value"), "_highest": col("_value")}
        )
        quartiles = _approx_quartiles(values, by)
    within_fences = col("_lowest").between(*outlier_fences(col("q1"), col("q3")))
    return (
        join_on_keys(bins, broadcast_if_small(quartiles), by)
        .groupBy(*columns(by))
        .agg(
            F.sum("_size").alias("n"),
            *(first(name).alias(name) for name in QUARTILES),
            F.min(when(within_fences, col("_lowest"))).alias("lower_whisker"),
            F.max(when(within_fences, col("_highest"))).alias("upper_whisker"),
            sum_or_zero(when(~within_fences, col("_size"))).alias("outlier_count"),
        )
    )


def find_outliers(
    df: DataFrame, by: Sequence[str], value_col: str, box_stats: DataFrame | None = None
) -> DataFrame:
    """Return the rows strictly outside their group's fences, with ``side`` set to ``low`` or ``high``.

    Pass precomputed ``box_statistics`` for ``df`` as ``box_stats`` to save two passes over the data.
    """
    if box_stats is None:
        box_stats = _exact_quartiles(
            _build_ranked_bins(_select_non_null_values(df, by, value_col), by), by
        )
    quartiles = broadcast_if_small(box_stats.select(*columns(by), *QUARTILES))
    low, high = outlier_fences(col("q1"), col("q3"))
    side = when(column(value_col) < low, "low").when(column(value_col) > high, "high")
    return (
        join_on_keys(df, quartiles, by)
        .withColumn("side", side)
        .dropna(subset="side")
        .drop(*QUARTILES)
    )


def _select_non_null_values(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    return df.select(
        *columns(by), column(value_col).cast("double").alias("_value")
    ).dropna(subset="_value")


def _sketch_quantiles(
    values: DataFrame, by: Sequence[str], probabilities: list[float]
) -> DataFrame:
    quantiles = percentile_approx("_value", probabilities, _SKETCH_ACCURACY)
    return (
        limit_sketch_tasks(values)
        .groupBy(*columns(by))
        .agg(quantiles.alias("_marks"), count("*").alias("_n"))
    )


def _approx_quartiles(values: DataFrame, by: Sequence[str]) -> DataFrame:
    quartile_cols = [col("_marks")[i].alias(name) for i, name in enumerate(QUARTILES)]
    return _sketch_quantiles(values, by, list(QUARTILES.values())).select(
        *columns(by), *quartile_cols
    )


def _estimate_brackets(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's size ``_n`` and a lower and upper bound for each statistic in ``_BRACKETS``."""
    probabilities = [
        p + sign * margin
        for margin in _MARGINS
        for sign in (-1, 1)
        for p in QUARTILES.values()
    ]
    num_too_narrow = sum(
        (col("_n") * (margin - 1 / _SKETCH_ACCURACY) < _RANK_PADDING).cast("int")
        for margin in _MARGINS
    )
    base_idx = least(num_too_narrow, lit(len(_MARGINS) - 1)) * 2 * len(QUARTILES)
    lower, upper = (
        {name: get("_marks", base_idx + offset + i) for i, name in enumerate(QUARTILES)}
        for offset in (0, len(QUARTILES))
    )
    lower["low_fence"], upper["high_fence"] = outlier_fences(lower["q1"], upper["q3"])
    upper["low_fence"], lower["high_fence"] = outlier_fences(upper["q1"], lower["q3"])
    return _sketch_quantiles(
        values, by, [min(max(p, 0.0), 1.0) for p in probabilities]
    ).select(
        *columns(by),
        "_n",
        *(lower[name].alias(f"_least_{name}") for name in _BRACKETS),
        *(upper[name].alias(f"_most_{name}") for name in _BRACKETS),
    )


def _build_ranked_bins(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return bins with their ``_size``, ``_lowest`` and ``_highest`` values, and cumulative count ``_last_rank``."""
    value = col("_value")
    in_bracket = reduce(
        or_,
        (
            value.between(col(f"_least_{name}"), col(f"_most_{name}"))
            for name in _BRACKETS
        ),
    )
    brackets_below = sum(
        (value > col(f"_most_{name}")).cast("int") for name in _BRACKETS
    )
    bins = (
        join_on_keys(values, broadcast_if_small(_estimate_brackets(values, by)), by)
        .groupBy(
            *columns(by),
            "_n",
            brackets_below.alias("_gap"),
            when(in_bracket, value).alias("_cell"),
        )
        .agg(
            count("*").alias("_size"),
            F.min(value).alias("_lowest"),
            F.max(value).alias("_highest"),
        )
    )
    return with_running_totals(bins, by, ["_lowest"], {"_last_rank": "_size"})


def _exact_quartiles(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    return bins.groupBy(*columns(by)).agg(
        *(_quantile(p).alias(name) for name, p in QUARTILES.items())
    )


def _quantile(probability: float) -> Column:
    rank = least(greatest(col("_n") * probability + 0.5, lit(1.0)), col("_n"))
    lower = _value_at_rank(floor(rank))
    upper = _value_at_rank(ceil(rank))
    return lower + first(rank % 1) * (upper - lower)


def _value_at_rank(rank: Column) -> Column:
    """Return the value at ``rank``. Raises if the sketch's brackets missed it and its bin holds multiple values."""
    bin_min, bin_max = (
        F.min(when(col("_last_rank") >= rank, col(bound)))
        for bound in ("_lowest", "_highest")
    )
    return when(
        bin_min != bin_max, raise_error("A quartile lies outside its sketched bracket")
    ).otherwise(bin_min)
