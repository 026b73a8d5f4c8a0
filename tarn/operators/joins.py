"""Join helpers that broadcast based on measured size and tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tarn.functions.names import column, columns
from tarn.scratch import checkpoint, checkpoint_size_upper_bound

BROADCAST_BYTES = 32 * 1024 * 1024

_WORD_BYTES = 8
_ONE_WORD_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}
_GROUP_ROWS = "_group_rows"


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame is safe to broadcast. This scans it, so it should be stored or checkpointed."""
    col_names = [f"column_{i}" for i in range(len(rows.columns))]
    size_exprs = [f"{_WORD_BYTES * (len(col_names) + 1)}L"]
    for name, (_, data_type) in zip(col_names, rows.dtypes):
        if data_type not in _ONE_WORD_TYPES:
            size_exprs.append(f"nvl(octet_length(string({name})), 0)")
    return (
        rows.toDF(*col_names)
        .selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)")
        .first()[0]
        <= BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, then hint a broadcast join if it is small and a sort-merge join otherwise."""
    checkpointed = checkpoint(rows)
    # Spark's size estimates for derived DataFrames are unreliable, so hint explicitly in both cases.
    return checkpointed.hint(
        "broadcast" if _is_small_checkpoint(checkpointed) else "merge"
    )


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The join keys appear once in the result."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_group_summary(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    min_rows: int = 1,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups with at least ``min_rows`` rows.

    A window would send each group to a single task. Instead, the summaries are computed first and broadcast if they
    are small. Otherwise, only the summaries of skewed groups are broadcast, and the remaining rows use a skew-free
    sort-merge join. ``rows`` is read several times, so it should be stored or checkpointed.
    """
    groups = rows.groupBy(*columns(keys)).agg(
        *aggregates, count("*").alias(_GROUP_ROWS)
    )
    groups = checkpoint(groups.filter(col(_GROUP_ROWS) >= min_rows))
    summaries = groups.drop(_GROUP_ROWS)
    if _is_small_checkpoint(groups):
        return join_on_keys(rows, broadcast(summaries), keys)

    # A skewed group has more rows than an average shuffle partition, so there are fewer such groups than partitions.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = groups.agg(F.sum(_GROUP_ROWS)).first()[0] / num_partitions
    skewed_summaries = broadcast(
        groups.filter(col(_GROUP_ROWS) > skew_threshold).drop(_GROUP_ROWS)
    )
    non_skewed_rows = join_on_keys(
        join_on_keys(rows, skewed_summaries, keys, "anti"),
        summaries.hint("merge"),
        keys,
    )
    return join_on_keys(rows, skewed_summaries, keys).union(non_skewed_rows)


def _is_small_checkpoint(checkpointed: DataFrame) -> bool:
    """Like ``is_small``, but skip the scan when the checkpoint's file sizes already show it is safe to broadcast."""
    return checkpoint_size_upper_bound(checkpointed) <= BROADCAST_BYTES or is_small(
        checkpointed
    )
