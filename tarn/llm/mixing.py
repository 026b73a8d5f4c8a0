"""Mix sources to target weights by entropy balancing (Hainmueller, "Entropy Balancing for Causal Effects", 2012).

The sampling rates that meet each source's token target while minimising relative entropy to one copy per document have
the form ``min(max_copies, exp(tilt * size))``, with one ``tilt`` per source. The tilts minimise a convex dual whose
gradient and diagonal Hessian are sums over documents, so each Newton step is one aggregation. Documents with the same
source and size are interchangeable, so the solver runs on grouped counts. Per-source state always stays in DataFrames.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from tarn.operators.joins import broadcast_if_small, is_small, join_on_keys
from tarn.operators.ordered import with_row_numbers
from tarn.scratch import checkpoint

_SOURCE = ["source"]
_CLASS = ["source", "size"]
_TOLERANCE = 1e-6
_MAX_STEPS = 100


def compute_source_sizes(sizes_df: DataFrame) -> DataFrame:
    """Sum the document sizes of each ``source`` into ``source_size``."""
    return sizes_df.groupBy("source").agg(F.sum(_size()).alias("source_size"))


def allocate_targets(
    sources_df: DataFrame, budget: float | None = None, max_copies: int = 3
) -> DataFrame:
    """Allocate a token ``budget`` (default: all tokens) across sources, given their ``source_size`` and ``weight``.

    Returns ``source`` and ``target``. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed by weight until no target exceeds its cap. Null or negative weights are treated as 0.
    """
    weight, limit = col("weight"), col("limit")
    sources_df = checkpoint(
        sources_df.select(
            "source",
            greatest(weight.cast("double"), lit(0.0)).alias("weight"),
            (coalesce("source_size", lit(0)) * max_copies).alias("limit"),
        )
    )
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * scale > limit
        num_capped, total_limit, capped_tokens, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(limit),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.select(
                "source", least(weight * scale, limit).alias("target")
            )
        remaining_budget = (total_limit / max_copies if budget is None else budget) - (
            capped_tokens or 0
        )
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def plan_mix(
    sizes_df: DataFrame,
    targets_df: DataFrame,
    max_copies: int = 3,
    length_power: float = 1.0,
) -> DataFrame:
    """Compute each document's copy count from its ``doc_id``, ``source`` and ``size``, and its source's ``target``.

    Returns those columns plus ``source_size``, the tilted sampling ``rate``, and ``copies``: the rate rounded up or
    down so that each source's token count is close to its target. Among documents with the same source and size, a hash
    of ``doc_id`` selects which are rounded up, so the result is deterministic. The tilt is applied to
    ``size ** length_power``; a power of 0 gives a uniform rate per source, preserving its length distribution.

    A null source is treated as a regular source. Sources without a target and documents with a null, negative or zero
    size get no copies. Duplicate targets are summed, and an unreachable target gives each of the source's documents
    ``max_copies`` copies. Duplicate rows count as separate documents, and other columns are ignored. ``sizes_df`` is
    scanned several times, so it should be materialised.
    """
    sizes_df = sizes_df.select("doc_id", "source", _size().alias("size"))
    classes_df = checkpoint(
        sizes_df.groupBy(*_CLASS).agg(count("*").alias("documents"))
    )
    totals_df = classes_df.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    targets_df = targets_df.groupBy("source").agg(
        F.sum("target").cast("double").alias("target")
    )
    sources_df = join_on_keys(totals_df, targets_df, _SOURCE, "left").fillna(
        0.0, "target"
    )

    length_factor = F.pow("size", lit(length_power))
    rate = (
        when((col("size") == 0) | (col("target") <= 0), 0.0)
        .when(col("target") >= col("source_size") * max_copies, float(max_copies))
        .otherwise(least(exp(col("tilt") * length_factor), lit(max_copies)))
    )
    tilts_df = _solve_dual(
        classes_df, sources_df, rate, length_factor, max_copies
    ).select("source", "source_size", "target", "tilt")
    rates_df = (
        join_on_keys(classes_df, tilts_df, _SOURCE)
        .withColumn("rate", rate)
        .drop("tilt")
    )
    rounded_df = rates_df.groupBy("source").applyInArrow(
        _round_rates, f"{rates_df.schema.toDDL()}, rounded_up long"
    )

    numbered_df = with_row_numbers(
        sizes_df, _CLASS, [xxhash64("doc_id"), "doc_id"], "number"
    )
    copies = floor("rate") + (col("number") <= col("rounded_up")).cast("int")
    return join_on_keys(numbered_df, broadcast_if_small(rounded_df), _CLASS).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        copies.cast("int").alias("copies"),
    )


def replicate_documents(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each row by the planned copy count for its ``doc_id``, adding a 1-based ``copy`` column.

    Rows that share an id, including null, each use the maximum copy count planned for that id.
    """
    copies_df = (
        plan_df.filter("copies > 0")
        .groupBy(col("doc_id").alias("taken_id"))
        .agg(F.max("copies").alias("copies"))
    )
    copies_df = broadcast_if_small(copies_df)
    base_df = docs_df.drop("copy")
    copy_number = explode(sequence(lit(1), copies_df["copies"])).alias("copy")
    return base_df.join(
        copies_df, base_df["doc_id"].eqNullSafe(copies_df["taken_id"])
    ).select(base_df["*"], copy_number)


def _size() -> Column:
    return greatest(col("size").cast("long"), lit(0))


def _exact_sum(value: Column) -> Column:
    """Sum in fixed-point decimal so that the result does not depend on task completion order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _solve_dual(
    classes: DataFrame,
    sources_df: DataFrame,
    rate: Column,
    length_factor: Column,
    max_copies: int,
) -> DataFrame:
    """Add each source's ``tilt`` using Newton's method, falling back to bisection if a step leaves the bracket."""
    tilt = col("tilt")
    target = col("target")
    expected_tokens = col("supplied")
    # Length factors are at least 1, so the lower bound undershoots the target and the upper bound reaches the cap.
    low = least(log(try_divide(target, col("source_size"))), lit(0.0)) - 1
    state_df = checkpoint(
        sources_df.withColumns(
            {"tilt": lit(0.0), "low": low, "high": lit(math.log(max_copies))}
        )
    )
    join_hint = "broadcast" if is_small(state_df) else "merge"

    tokens = col("documents") * col("size") * rate
    slope = when(rate < max_copies, tokens * length_factor)
    aggregates = [
        _exact_sum(tokens).alias("supplied"),
        _exact_sum(slope).alias("hessian"),
    ]
    clamped_target = least(greatest(target, lit(0)), col("source_size") * max_copies)
    converged = F.abs(expected_tokens - clamped_target) <= _TOLERANCE * (
        clamped_target + 1
    )
    low = when(expected_tokens < target, tilt).otherwise(col("low"))
    high = when(expected_tokens > target, tilt).otherwise(col("high"))
    # The gradient is expected_tokens - target. The difference of logs has the same root and is much closer to linear.
    newton_tilt = tilt - try_divide(
        expected_tokens * (log(expected_tokens) - log(target)), col("hessian")
    )
    next_tilt = (
        when(converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    for _ in range(_MAX_STEPS):
        step_df = (
            join_on_keys(classes, state_df.hint(join_hint), _SOURCE)
            .groupBy(*state_df.columns)
            .agg(*aggregates)
        )
        step_df = checkpoint(
            step_df.withColumns(
                {"solved": converged, "tilt": next_tilt, "low": low, "high": high}
            )
        )
        state_df = step_df.select(*state_df.columns)
        if step_df.filter("NOT solved").isEmpty():
            return state_df.hint(join_hint)
    raise ArithmeticError(f"The tilts did not settle in {_MAX_STEPS} steps")


def _round_rates(classes: pa.Table) -> pa.Table:
    """Add the ``rounded_up`` document count per size, carrying the rounding error from longer to shorter documents.

    A source with n tokens has fewer than sqrt(2n) distinct sizes, which bounds the size of this table.
    """
    classes = classes.sort_by([("size", "descending")])
    sizes, doc_counts, rates = (
        classes[name].to_numpy() for name in ("size", "documents", "rate")
    )
    rounded_up = np.zeros(len(classes), np.int64)
    residual = 0.0
    for row in np.flatnonzero(rates % 1):
        residual += rates[row] % 1 * doc_counts[row] * sizes[row]
        rounded_up[row] = min(max(round(residual / sizes[row]), 0), doc_counts[row])
        residual -= rounded_up[row] * sizes[row]
    return classes.append_column("rounded_up", pa.array(rounded_up))
