"""Replay a source table's loads to derive the changes made by each load and the table's state after it.

Rows are shuffled once, by key, and deduplicated to one row per key and load. A key's window therefore holds at most
one row per load, regardless of how many duplicates there were. Each load's effect is computed as a delta from the
key's previous row, which avoids rebuilding the table for every load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tarn.functions.names import column, columns
from tarn.functions.numbers import or_zero
from tarn.functions.rows import prepend_key_hash
from tarn.operators.groups import repartition_by_group
from tarn.operators.ordered import with_running_totals


def change_audit(
    df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Count each load's ``delivered`` rows, ``discarded`` duplicates, and inserted, changed and unchanged keys.

    A key counts as changed if any of ``tracked_cols`` differs. ``table_rows`` is the table's row count after the load.
    """
    load_counts = (
        _build_revisions(df, keys, tracked_cols)
        .groupBy("loaded_at")
        .agg(
            F.sum("copies").alias("delivered"),
            F.sum(col("copies") - 1).alias("discarded"),
            count_if(col("before").isNull()).alias("inserted"),
            count_if(col("before") != col("after")).alias("changed"),
            count_if(col("before") == col("after")).alias("unchanged"),
        )
    )
    return with_running_totals(
        load_counts, [], ["loaded_at"], {"table_rows": "inserted"}
    )


def version_history(
    df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build each key's SCD Type 2 history of ``tracked_cols``. A version is valid from its load to the next change."""
    load_window = _load_order_window(keys)
    return (
        _build_revisions(df, keys, tracked_cols)
        .filter(~col("after").eqNullSafe(col("before")))
        .select(
            *columns(keys),
            row_number().over(load_window).alias("version_no"),
            col("loaded_at").alias("valid_from"),
            lead("loaded_at").over(load_window).alias("valid_to"),
            "after.*",
        )
    )


def totals_as_of(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the merged table's ``table_rows`` and measure sums ``as_of`` each load. A sum with no values is null."""
    deltas = {"table_rows": count_if(col("before").isNull())}
    for i, measure in enumerate(measures):
        before = col("before")[measure]
        after = col("after")[measure]
        deltas[f"sum_{i}"] = F.sum(or_zero(after) - or_zero(before))
        deltas[f"values_{i}"] = count(after) - count(before)

    load_deltas = (
        _build_revisions(df, keys, measures)
        .groupBy(col("loaded_at").alias("as_of"))
        .agg(*(delta.alias(f"step_{name}") for name, delta in deltas.items()))
    )
    sums = [
        when(col(f"values_{i}") > 0, col(f"sum_{i}")).alias(measure)
        for i, measure in enumerate(measures)
    ]
    totals = with_running_totals(
        load_deltas, [], ["as_of"], {name: f"step_{name}" for name in deltas}
    )
    return totals.select("as_of", "table_rows", *sums)


def _build_revisions(
    df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and load, with the tracked values ``before`` and ``after`` and a count of ``copies``."""

    def deduplicate_per_load(input_df: DataFrame) -> DataFrame:
        # Per-column aggregates allow hash aggregation, whereas aggregating a whole struct would require a sort.
        return input_df.groupBy(*columns(keys), "loaded_at").agg(
            F.min("row_ord").alias("row_ord"),
            F.sum("copies").alias("copies"),
            *(min_by(column(name), "row_ord").alias(name) for name in tracked_cols),
        )

    projected_df = df.select(
        *columns([*keys, *tracked_cols]), "loaded_at", "row_ord", lit(1).alias("copies")
    )
    return (
        deduplicate_per_load(
            repartition_by_group(projected_df, keys, deduplicate_per_load)
        )
        .select(
            *columns(keys),
            "loaded_at",
            "copies",
            struct(*columns(tracked_cols)).alias("after"),
        )
        .withColumn("before", lag("after").over(_load_order_window(keys)))
    )


def _load_order_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*prepend_key_hash(keys)).orderBy("loaded_at")
