"""Running totals, ranks and lags for groups that are too large for one task.

A window sorts each group in a single task. These operators range-partition the rows into evenly sized
slices, evaluate the window within each slice, and adjust it with a carry value from the preceding slices.
Only the first group of a slice can start in an earlier one, so there is at most one carry per shuffle
partition, and the carries are safe to broadcast at any data size.

The partitioned rows are checkpointed, so select the columns you need first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tarn.functions.names import columns
from tarn.functions.numbers import or_zero
from tarn.operators.joins import broadcast_if_small
from tarn.operators.ranking import SortOrder
from tarn.scratch import checkpoint

# Identifies the rows of one group within one slice.
_SLICE_GROUP_KEYS = ["_slice", "_group"]


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    totals: Mapping[str, Column | str],
) -> DataFrame:
    """Add a cumulative sum per group for each entry in ``totals``, treating nulls as 0."""
    partitioned_df = _range_partition(df, by, order_by)
    partial_sums_df = partitioned_df.groupBy(*_SLICE_GROUP_KEYS).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    carry = struct(
        *(F.sum(name).over(_preceding_slices_window()).alias(name) for name in totals)
    )

    running_window = _slice_group_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: or_zero(col("_carry")[name]) + or_zero(F.sum(value).over(running_window))
        for name, value in totals.items()
    }
    return _apply_carry(partitioned_df, partial_sums_df, carry, running_totals)


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``, by simply offsetting each row's position in its slice."""
    partitioned_df = _range_partition(df, by, order_by)
    sizes_df = partitioned_df.groupBy(*_SLICE_GROUP_KEYS).agg(
        count("*").alias("size"), F.min("_place").alias("start")
    )
    offset = or_zero(F.sum("size").over(_preceding_slices_window())) + 1 - col("start")
    joined_df = partitioned_df.join(
        broadcast_if_small(sizes_df.select(*_SLICE_GROUP_KEYS, offset.alias("_shift"))),
        _SLICE_GROUP_KEYS,
    )
    return joined_df.withColumn(output_col, col("_place") + col("_shift")).drop(
        *_SLICE_GROUP_KEYS, "_place", "_shift"
    )


def with_previous(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, fields: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``fields`` from the group's preceding row, or null for its first row."""
    partitioned_df = _range_partition(df, by, order_by)
    value = struct(*columns(fields))
    last_values_df = partitioned_df.groupBy(*_SLICE_GROUP_KEYS).agg(
        max_by(value, "_place").alias("last")
    )
    previous = coalesce(lag(value).over(_slice_group_window()), "_carry")
    return _apply_carry(
        partitioned_df,
        last_values_df,
        last("last").over(_preceding_slices_window()),
        {"previous": previous},
    )


def with_last_non_null(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, value: Column
) -> DataFrame:
    """Forward-fill ``value`` within each group and add the result as ``latest``."""
    partitioned_df = _range_partition(df, by, order_by)
    # Only the first group of a slice can receive a carry, and only the last can produce one.
    bounds_df = partitioned_df.groupBy("_slice").agg(
        array(F.min("_group"), F.max("_group")).alias("_outer")
    )
    boundary_groups_df = partitioned_df.join(broadcast(bounds_df), "_slice").filter(
        array_contains("_outer", col("_group"))
    )
    last_values_df = boundary_groups_df.groupBy(*_SLICE_GROUP_KEYS).agg(
        max_by(value, when(value.isNotNull(), col("_place"))).alias("last")
    )
    running_window = _slice_group_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest = coalesce(last(value, ignorenulls=True).over(running_window), "_carry")
    return _apply_carry(
        partitioned_df,
        last_values_df,
        last("last", ignorenulls=True).over(_preceding_slices_window()),
        {"latest": latest},
    )


def rank_descending(
    df: DataFrame, by: Sequence[str], value_col: str, spread_by: str
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a greater ``value_col``, which must not be null.

    Tied rows share a rank, but are still distributed across slices by the ``spread_by`` column.
    """
    partitioned_df = _range_partition(df, by, [desc(value_col), spread_by])
    count_above_min = F.min(struct(value_col, "_place"))["_place"] - F.min("_place")
    summary_df = (
        partitioned_df.groupBy(*_SLICE_GROUP_KEYS)
        .agg(
            count("*").alias("size"),
            F.min(value_col).alias("lowest"),
            count_above_min.alias("above_lowest"),
        )
        .withColumn("offset", or_zero(F.sum("size").over(_preceding_slices_window())))
    )
    # A tie that spans multiple slices keeps the rank assigned in the first slice.
    boundary_tie = struct(
        "lowest", (col("offset") + col("above_lowest") + 1).alias("rank")
    )
    carry = struct(
        "offset", F.min(boundary_tie).over(_preceding_slices_window()).alias("tie")
    )

    local_rank = F.rank().over(
        Window.partitionBy(*_SLICE_GROUP_KEYS).orderBy(desc(value_col))
    )
    continues_tie = col(value_col) == col("_carry.tie.lowest")
    rank = when(continues_tie, col("_carry.tie.rank")).otherwise(
        or_zero("_carry.offset") + local_rank
    )
    return _apply_carry(partitioned_df, summary_df, carry, {"rank": rank})


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition and sort the rows, then checkpoint so the sampled boundaries stay fixed across reads."""
    sort_cols = [*columns(by), *order_by]
    position_cols = {
        "_group": struct(*columns(by)) if by else lit(0),
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(position_cols)
    )


def _slice_group_window() -> WindowSpec:
    return Window.partitionBy(*_SLICE_GROUP_KEYS).orderBy("_place")


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_carry(
    partitioned_df: DataFrame,
    summary_df: DataFrame,
    carry: Column,
    output_exprs: Mapping[str, Column],
) -> DataFrame:
    """Join the carries and evaluate ``output_exprs``, one task per slice. ``_carry`` is null in a group's first slice."""
    has_preceding_slice = count("*").over(_preceding_slices_window()) > 0
    carry_df = summary_df.select(
        *_SLICE_GROUP_KEYS, when(has_preceding_slice, carry).alias("_carry")
    ).dropna(subset="_carry")
    num_partitions = partitioned_df.rdd.getNumPartitions()
    if num_partitions > 1:
        partitioned_df = partitioned_df.repartitionById(num_partitions, col("_slice"))
    else:
        # Adaptive query execution fit all rows into one partition, so no shuffle or carry is needed.
        partitioned_df = partitioned_df.coalesce(1)
        carry_df = carry_df.limit(0)
    return (
        partitioned_df.join(broadcast(carry_df), _SLICE_GROUP_KEYS, "left")
        .withColumns(output_exprs)
        .drop(*_SLICE_GROUP_KEYS, "_place", "_carry")
    )
