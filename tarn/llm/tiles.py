"""Split a group that is too large for one task into tiles (block pairs) that cover every required comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tarn.operators.joins import broadcast_if_small, with_group_summary


def required_block_count(
    block_fraction: Column, condition: Column | bool = True
) -> Column:
    """Aggregate the number of blocks needed for rows matching ``condition``, each filling ``block_fraction`` of one."""
    return least(
        ceil(F.sum(when(lit(condition), block_fraction).otherwise(0))),
        count_if(lit(condition)),
    )


def assign_block(id_col: str, block_count_col: str) -> Column:
    return pmod(xxhash64("cell", id_col), col(block_count_col))


def assign_unresolved_tiles(
    members: DataFrame, id_col: str, block_fraction: Column
) -> DataFrame:
    """Replicate rows per ``tile`` so that any two in a ``cell`` share a tile, unless both are resolved.

    Rows with the cell's most frequent ``root`` are resolved (``settled``) and need no comparison with each other. They
    go into separate blocks from the unresolved (``open``) rows, and a tile pairs an unresolved block with any block.
    The cost is therefore O(unresolved rows * all rows), which is linear as long as nearly all rows share one root.
    """
    top_roots = members.groupBy("cell", "root").count().groupBy("cell")
    top_roots = top_roots.agg(F.max(struct("count", "root"))["root"].alias("largest"))
    is_unresolved = col("root") != col("largest")
    counts = [
        required_block_count(block_fraction, is_unresolved).alias("open"),
        required_block_count(block_fraction, ~is_unresolved).alias("settled"),
    ]
    with_counts = with_group_summary(
        members.join(broadcast_if_small(top_roots), "cell"), ["cell"], counts
    ).filter("open > 0")

    block = when(is_unresolved, assign_block(id_col, "open")).otherwise(
        col("open") + assign_block(id_col, "settled")
    )
    partner_blocks = sequence(
        lit(0), col("open") + when(is_unresolved, col("settled")).otherwise(0) - 1
    )
    paired = with_counts.select(
        *members.columns, block.alias("block"), explode(partner_blocks).alias("partner")
    )
    tile = shiftleft(least("block", "partner"), 32) + greatest("block", "partner")
    return paired.select(*members.columns, tile.alias("tile"))
