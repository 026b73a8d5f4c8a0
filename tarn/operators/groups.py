"""Co-locate each group's rows in one partition, without letting a skewed group overload a task.

A window over a location's days or a key's loads is bounded only after deduplication. Deduplicating every group up
front would require a second shuffle of the whole table, so it is done only for skewed groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, xxhash64

from tarn.functions.names import columns
from tarn.functions.rows import prepend_key_hash

SAMPLED_SHARE = 0.01
# A group with fewer sampled rows may only look skewed because of sampling noise, and is small in any case.
_MIN_SAMPLED_ROWS = 10


def repartition_by_group(
    rows: DataFrame,
    by: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame],
    sort: bool = False,
) -> DataFrame:
    """Repartition ``rows`` by group, so that downstream windows and aggregations need no further shuffle.

    Skewed groups first pass through ``pre_aggregate`` while still distributed across the cluster. It must bound each
    group's size, preserve the columns, and not change the caller's result. Skew is detected eagerly, by scanning the
    ``by`` columns.

    With ``sort``, each task writes a group's rows contiguously, so their shared values compress well in the shuffle.
    """
    group_hash = xxhash64(*columns(by))
    if skewed_groups := _find_skewed_groups(rows, group_hash):
        is_skewed = group_hash.isin(skewed_groups)
        rows = pre_aggregate(rows.filter(is_skewed)).unionByName(
            rows.filter(~is_skewed)
        )
    if sort:
        # Fix the partition count: AQE coalesces by compressed size and would give each task several times the rows.
        return rows.sortWithinPartitions(*prepend_key_hash(by)).repartition(
            _shuffle_partitions(rows), *columns(by)
        )
    return rows.repartition(*columns(by))


def _find_skewed_groups(rows: DataFrame, group: Column) -> list[int]:
    """Use a sample to find groups that would fill half a shuffle partition. Returns at most two per partition."""
    max_groups = 2 * _shuffle_partitions(rows)
    sample = rows.select(group.alias("group")).sample(SAMPLED_SHARE, seed=0)
    group_sizes = dict(
        sample.rollup("group")
        .count()
        .orderBy(desc("count"))
        .limit(max_groups + 1)
        .collect()
    )
    total = group_sizes.pop(None, 0)
    return [
        key
        for key, size in group_sizes.items()
        if size >= max(total / max_groups, _MIN_SAMPLED_ROWS)
    ]


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
