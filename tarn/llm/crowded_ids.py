"""Skew handling for hot keys: ids shared by many rows, such as null or a default value.

Operators hash-partition rows by value, so identical rows always land in the same partition. To avoid this skew, they
are collapsed into one row with a count and expanded again at the end. When ids are nearly unique, the only overhead is
a single count aggregation over the id column.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, explode, least, lit, sequence

from tarn.operators.joins import is_small, join_on_keys
from tarn.scratch import checkpoint, spill

# Keys with at most this many rows cause no meaningful skew.
_HOT_KEY_THRESHOLD = 3
_ROWS_PER_BUCKET = 10_000


class HotKeys:
    """The values of ``key``, including null, that occur more than ``few`` times in ``rows``."""

    def __init__(self, rows: DataFrame, key: str, few: int = _HOT_KEY_THRESHOLD):
        hot_keys = (
            rows.groupBy(key).agg((count("*") > few).alias("crowded")).filter("crowded")
        )
        self._key, self._ids = key, checkpoint(hot_keys)
        self.exist = not self._ids.isEmpty()
        self._are_listed = self.exist and is_small(self._ids)

    def mark(self, rows: DataFrame) -> DataFrame:
        """Flag hot-key rows as ``crowded``. If there are too many keys to broadcast, flag all rows to avoid a join."""
        if not self._are_listed:
            return rows.withColumn("crowded", lit(self.exist))
        return join_on_keys(rows, broadcast(self._ids), [self._key], "left").fillna(
            False, "crowded"
        )

    def collapse(self, rows: DataFrame) -> DataFrame:
        """Deduplicate hot-key rows and add ``repeats``, the number of input rows each output row represents."""
        flagged = self.mark(rows)
        non_hot_rows = flagged.filter("NOT crowded").select(
            *rows.columns, lit(1).cast("long").alias("repeats")
        )
        return non_hot_rows.union(
            flagged.filter("crowded").groupBy(*rows.columns).count()
        )

    def restore(self, results: DataFrame) -> DataFrame:
        """Undo ``collapse`` by emitting each row ``repeats`` times, spreading large expansions across tasks."""
        if not self.exist:
            return results.drop("repeats")
        results = spill(results)
        start = col("first")
        repeats = col("repeats")
        num_partitions = int(
            results.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        expanded = (
            results.filter(repeats > 1)
            .withColumn(
                "first", explode(sequence(lit(0), repeats - 1, lit(_ROWS_PER_BUCKET)))
            )
            .repartition(num_partitions)
            .withColumn(
                "copy",
                explode(sequence(start, least(start + _ROWS_PER_BUCKET, repeats) - 1)),
            )
        )
        return (
            results.filter(repeats == 1)
            .union(expanded.select(*results.columns))
            .drop("repeats")
        )
