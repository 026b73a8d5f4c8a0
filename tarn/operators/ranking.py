"""Top-k selection and deduplication by key.

Spark evaluates a filtered ``row_number`` both before and after the shuffle, so each map task emits only its
local top rows per group and a hot key never overloads a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, monotonically_increasing_id

from tarn.functions.names import columns
from tarn.functions.rows import prepend_key_hash

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``."""
    row_number = F.row_number().over(
        Window.partitionBy(*columns(by)).orderBy(*order_by)
    )
    return df.withColumn("rank", row_number).filter(col("rank") <= k)


def top_rows(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows overall with a 1-based ``rank``, avoiding a full sort."""
    # Row IDs give the ranks only in a single sorted partition. Coalesce, since Catalyst may drop a redundant limit.
    top_df = df.orderBy(*order_by).limit(k).coalesce(1)
    return top_df.withColumn("rank", (monotonically_increasing_id() + 1).cast("int"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, subkeys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Null keys compare equal.

    ``subkeys`` are also part of the key but are sorted last, so the output stays ordered for grouping by ``keys``.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*prepend_key_hash(keys), *columns(subkeys)).orderBy(
            *order_by
        )
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_current_rows(
    df: DataFrame, keys: Sequence[str], subkeys: Sequence[str] = ()
) -> DataFrame:
    """Return the current row for each key of an ingested table: the first row from the key's latest load."""
    return first_per_key(df, keys, latest_first_order(), subkeys)


def latest_first_order() -> SortOrder:
    """Return the sort order that puts each key's current row first."""
    return [desc("loaded_at"), "row_ord"]
