"""Iterative removal of box plot (IQR) outliers until no group has any left.

A group's remaining values always form a contiguous range in sort order. The values are therefore ranked once, in a
single shuffle, and written in order; each iteration only moves the bounds of each range. An iteration costs two
lookups that skip all but a few Parquet pages and return at most six numbers per group, whereas recomputing from the
input would cost three scans. This suits a small number of very large groups, such as countries.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, first, lit

from tarn.functions.names import column, columns
from tarn.operators.box import QUARTILES, outlier_fences
from tarn.operators.joins import join_on_keys
from tarn.operators.ordered import with_row_numbers
from tarn.scratch import spill

_GROUPS_PER_LOOKUP = 50
_SPAN_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "size": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "steps": pa.int32(),
    }
)


@dataclass
class _RankRange:
    """The inclusive rank range of a group's remaining values."""

    group: str
    size: int
    start: int
    end: int
    steps: int = 0

    def quartile_ranks(self) -> list[float]:
        n = self.end - self.start + 1
        return [
            self.start - 1 + min(max(n * QUARTILES[name] + 0.5, 1), n)
            for name in ("q1", "q3")
        ]


def remove_outliers_iteratively(
    df: DataFrame, by: str, value_col: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Remove outliers until convergence and return each group's iteration count, row counts and remaining-value stats.

    ``by`` must be a string column. Skewed values are salted across tasks using the ``spread_by`` columns.
    """
    salt = F.hash(lit(0), *columns(spread_by)).alias("spread")
    values_df = df.select(
        column(by).alias("group"), column(value_col).cast("double").alias("value"), salt
    )
    ranked_df = spill(
        with_row_numbers(
            values_df.dropna(subset="value"), [], values_df.columns, "rank"
        ).drop("spread")
    )

    bounds_df = ranked_df.groupBy("group").agg(count("*"), F.min("rank"), F.max("rank"))
    rank_ranges = [_RankRange(*row) for row in bounds_df.collect()]
    pending = rank_ranges
    while pending:
        pending = (
            _trim_outliers_once(ranked_df, pending[:_GROUPS_PER_LOOKUP])
            + pending[_GROUPS_PER_LOOKUP:]
        )

    final_ranges_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist([*map(asdict, rank_ranges)], _SPAN_SCHEMA)
    )
    return (
        join_on_keys(ranked_df, final_ranges_df, ["group"])
        .filter(col("rank").between(col("start"), col("end")))
        .groupBy(col("group").alias(by))
        .agg(
            first("steps").alias("rounds"),
            count("*").alias("kept"),
            (first("size") - count("*")).alias("removed"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
    )


def _trim_outliers_once(
    ranked_df: DataFrame, rank_ranges: list[_RankRange]
) -> list[_RankRange]:
    """Trim the current outliers from each range in place and return the ranges that changed."""
    value_by_rank = _values_at_ranks(
        ranked_df,
        [rank for rank_range in rank_ranges for rank in rank_range.quartile_ranks()],
    )
    low_filters, high_filters = [], []
    for rank_range in rank_ranges:
        lower_fence, upper_fence = outlier_fences(
            *(value_by_rank[rank] for rank in rank_range.quartile_ranks())
        )
        range_filter = f"rank >= {rank_range.start} AND rank <= {rank_range.end}"
        low_filters.append(f"{range_filter} AND value < DOUBLE('{lower_fence!r}')")
        high_filters.append(f"{range_filter} AND value > DOUBLE('{upper_fence!r}')")

    outlier_counts_df = (
        ranked_df.filter(_any_of(low_filters + high_filters))
        .groupBy("group")
        .agg(count_if(expr(_any_of(low_filters))), count("*"))
    )
    range_by_group = {rank_range.group: rank_range for rank_range in rank_ranges}
    trimmed_ranges = []
    for group, low_count, total_count in outlier_counts_df.collect():
        rank_range = range_by_group[group]
        rank_range.start += low_count
        rank_range.end -= total_count - low_count
        rank_range.steps += 1
        trimmed_ranges.append(rank_range)
    return trimmed_ranges


def _values_at_ranks(ranked_df: DataFrame, ranks: list[float]) -> dict[float, float]:
    """Look up the value at each rank, interpolating linearly for fractional ranks."""
    rank_filter = _any_of(
        f"rank >= {math.floor(rank)} AND rank <= {math.ceil(rank)}" for rank in ranks
    )
    value_by_rank = dict(
        ranked_df.filter(rank_filter).select("rank", "value").collect()
    )

    def interpolate(rank: float) -> float:
        lower = value_by_rank[math.floor(rank)]
        upper = value_by_rank[math.ceil(rank)]
        return lower + rank % 1 * (upper - lower)

    return {rank: interpolate(rank) for rank in ranks}


def _any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions)
