"""Operators for merging an incoming batch into an existing table."""

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from tarn.functions.names import column, columns
from tarn.functions.rows import DIGEST, prepend_key_hash, with_digest
from tarn.operators.groups import repartition_by_group
from tarn.operators.joins import with_group_summary
from tarn.operators.ordered import with_row_numbers
from tarn.operators.ranking import first_per_key
from tarn.scratch import checkpoint

Side = Literal["incoming", "existing"]

INCOMING = "_incoming"
_REPEATS = "_repeats"


class ColumnMismatchError(ValueError):
    """Raised when the incoming batch and the existing table have different column names."""


def align_and_union(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both sides in the existing table's column order, flagging batch rows in the ``INCOMING`` column.

    Columns are matched by name. Mismatched types are widened from integer to double to string.
    """
    mismatched_cols = set(existing.columns) ^ set(incoming.columns)
    if mismatched_cols:
        raise ColumnMismatchError(
            f"Columns on only one side of the merge: {sorted(mismatched_cols)}"
        )
    widened_cols = [
        column(field.name).cast(
            _widen_type(field.dataType, incoming.schema[field.name].dataType)
        )
        for field in existing.schema
    ]
    return existing.select(*widened_cols, lit(False).alias(INCOMING)).union(
        incoming.select(*widened_cols, lit(True))
    )


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: str,
    prefer: Side = "incoming",
) -> DataFrame:
    """Return the first row per key by ``order_by`` from the preferred side, falling back to the other side.

    Key matching is null-safe, so a row without a province can be updated. ``prefer="existing"`` only inserts new
    keys. Existing rows are deduplicated too, and the merge is idempotent.
    """
    side_order = {"incoming": desc(INCOMING), "existing": asc(INCOMING)}[prefer]
    return first_per_key(
        align_and_union(existing, incoming), keys, [side_order, column(order_by)]
    ).drop(INCOMING)


def upsert_outcomes(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: str,
    prefer: Side = "incoming",
    series_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the ``upsert`` result with each key's merge outcome. ``order_by`` must be unique and non-null.

    ``outcome`` is ``inserted``, ``updated`` or ``kept``, and ``ignored_rows`` counts the incoming rows discarded
    for the key.

    For daily time series, ``series_keys`` may list the keys other than the date. Rows are then partitioned by
    series, which gives the same result with a smaller shuffle unless most keys are heavily duplicated.
    """
    is_incoming = col(INCOMING)
    side_filters = (~is_incoming, is_incoming)
    existing_count, incoming_count = (
        F.sum(when(cond, col(_REPEATS)).otherwise(0)) for cond in side_filters
    )
    use_incoming = incoming_count > 0 if prefer == "incoming" else existing_count == 0
    precedence = struct(is_incoming != (prefer == "incoming"), column(order_by))
    selected_row = min_by(struct(*columns(existing.columns)), precedence).alias(
        "_winner"
    )

    def deduplicate_per_side(skewed_df: DataFrame) -> DataFrame:
        deduped_df = skewed_df.groupBy(*prepend_key_hash(keys), INCOMING).agg(
            selected_row, count("*").alias(_REPEATS)
        )
        return deduped_df.select("_winner.*", INCOMING, _REPEATS)

    combined_df = align_and_union(existing, incoming).withColumn(_REPEATS, lit(1))
    group_cols = prepend_key_hash(keys)
    if series_keys:
        combined_df = repartition_by_group(
            combined_df, series_keys, deduplicate_per_side, sort=True
        )
        # Produces the same groups in series order, which is also cheaper to store.
        group_cols = [
            *prepend_key_hash(series_keys),
            *columns(key for key in keys if key not in series_keys),
        ]
    return (
        combined_df.groupBy(*group_cols)
        .agg(
            selected_row,
            when(existing_count == 0, "inserted")
            .when(use_incoming, "updated")
            .otherwise("kept")
            .alias("outcome"),
            (incoming_count - use_incoming.cast("int")).alias("ignored_rows"),
        )
        .select("_winner.*", "outcome", "ignored_rows")
    )


def distinct_union(
    existing: DataFrame,
    incoming: DataFrame,
    ordinal: str,
    ignore: Collection[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Union and deduplicate, keeping each first occurrence with its ``stored_copies`` and ``incoming_copies`` counts.

    Duplicates match on every column except ``ordinal`` and ``ignore``. Only the columns in ``keep`` (all by
    default) are shuffled and returned.
    """
    output_cols = keep or existing.columns
    side_filters = {"stored_copies": ~col(INCOMING), "incoming_copies": col(INCOMING)}
    hashed_df = with_digest(
        align_and_union(existing, incoming), ignore=[INCOMING, ordinal, *ignore]
    )
    deduped_df = _deduplicate_by_digest(
        hashed_df,
        output_cols,
        ordinal,
        ignore,
        *(count_if(cond).alias(name) for name, cond in side_filters.items()),
    )
    return deduped_df.select(*columns(output_cols), *side_filters)


def positional_merge(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    ordinal: str,
    within: Sequence[str] = (),
    ignore: Collection[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Drop each row whose key appears at an earlier position in the batch, then remove exact duplicates.

    A row's position is its rank by ``ordinal`` on its own side, partitioned by ``within``; ordinals must be
    unique per side. Keys containing a null never match. Deduplication and ``keep`` work as in
    ``distinct_union``. Unlike ``upsert``, this can return multiple rows per key.
    """
    output_cols = keep or existing.columns
    required_cols = dict.fromkeys(
        [*output_cols, *within, *keys, ordinal, INCOMING, *DIGEST]
    )
    hashed_df = with_digest(
        align_and_union(existing, incoming), ignore=[INCOMING, ordinal, *ignore]
    ).select(*columns(required_cols))
    # Row numbering samples its input before sorting, so checkpoint to read the large columns only once.
    numbered_df = with_row_numbers(
        checkpoint(hashed_df), [*within, INCOMING], [column(ordinal)], "_position"
    )

    can_match = col(INCOMING)
    for key in keys:
        can_match &= column(key).isNotNull()
    min_position = F.min(when(can_match, col("_position"))).alias("_earliest")
    filtered_df = with_group_summary(
        numbered_df, [*keys, *within], [min_position]
    ).filter(col("_earliest").isNull() | (col("_position") <= col("_earliest")))
    return _deduplicate_by_digest(filtered_df, output_cols, ordinal, ignore).select(
        *columns(output_cols)
    )


def _deduplicate_by_digest(
    df: DataFrame,
    output_cols: Sequence[str],
    ordinal: str,
    ignore: Collection[str],
    *count_aggs: Column,
) -> DataFrame:
    """Deduplicate by digest. Output columns shared by duplicates are added to the grouping key to avoid a sort."""
    group_cols = [
        name for name in output_cols if name != ordinal and name not in ignore
    ]
    first_values = [
        min_by(column(name), column(ordinal)).alias(name)
        for name in output_cols
        if name in ignore
    ]
    return df.groupBy(*DIGEST, *columns(group_cols)).agg(
        F.min(column(ordinal)).alias(ordinal), *first_values, *count_aggs
    )


def _widen_type(left: DataType, right: DataType) -> DataType:
    if left.simpleString() == right.simpleString():
        return left
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    return StringType()
