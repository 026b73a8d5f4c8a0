"""Append-only tables that retain every load for point-in-time reads, and their compaction."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, greatest, lead, lit, when

from tarn.functions.dates import month_label, utc_day
from tarn.functions.rows import prepend_key_hash
from tarn.operators.ranking import get_current_rows
from tarn.sources.lake import Lake

PERIOD = "_period"
"""Partition column: the row's load month, or ``COMPACTED_PERIOD`` for loads up to the compaction cutoff."""
COMPACTED_PERIOD = "0000-00"


def append_loads(lake: Lake, table: str, df: DataFrame) -> None:
    """Append rows to a table without merging. Each load's rows are contiguous in its monthly partition's files."""
    sorted_df = df.withColumn(PERIOD, _month(col("loaded_at"))).sortWithinPartitions(
        PERIOD, "loaded_at"
    )
    lake.append(table, sorted_df, PERIOD)


def read_as_of(
    lake: Lake, table: str, keys: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return each key's first row from its latest load at or before ``as_of``. Later partitions are pruned."""
    history_df = lake.read(table).filter(
        (col(PERIOD) <= _month(lit(as_of))) & (col("loaded_at") <= as_of)
    )
    return get_current_rows(history_df, keys).drop(PERIOD)


def compact(lake: Lake, table: str, keys: Sequence[str], cutoff: datetime) -> DataFrame:
    """Remove exactly the rows not visible to any read as of ``cutoff`` or later, and return the compacted table.

    Loads up to the cutoff are treated as one, and each load is deduplicated by key, all in a single shuffle. Readers
    see the previous table version until the new one is complete.
    """
    df = lake.read(table).withColumn("_shown_from", greatest("loaded_at", lit(cutoff)))
    period = when(col("loaded_at") <= cutoff, COMPACTED_PERIOD).otherwise(
        _month(col("loaded_at"))
    )
    visible_df = get_current_rows(df, [*keys, "_shown_from"]).drop("_shown_from")
    return lake.replace(table, visible_df.withColumn(PERIOD, period), PERIOD).drop(
        PERIOD
    )


def with_superseded_at(compacted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``superseded_at``, the key's next load time. A compacted table has at most one row per key and load."""
    key_window = Window.partitionBy(*prepend_key_hash(keys)).orderBy("loaded_at")
    return compacted_df.withColumn("superseded_at", lead("loaded_at").over(key_window))


def _month(timestamp: Column) -> Column:
    return month_label(utc_day(timestamp))
