"""Schema-agnostic expressions over whole rows and keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnull, lit, xxhash64

from tarn.functions.names import column, columns

DIGEST = ("_digest_high", "_digest_low")
KEY_HASH = "_key_hash"


def with_digest(df: DataFrame, ignore: Collection[str] = ()) -> DataFrame:
    """Add a 128-bit row hash as the ``DIGEST`` columns. Equal flat rows hash equally, including nulls and NaN.

    Comparing digests shuffles only 16 bytes per row, regardless of row size. Among a trillion
    distinct rows, the probability of any collision is about 1e-15.
    """
    value_cols = columns(name for name in df.columns if name not in ignore)
    # xxhash64 skips nulls, so hash the null flags too to capture their positions.
    null_flags = [isnull(col_name) for col_name in value_cols]
    return df.withColumns(
        {name: xxhash64(lit(name), *null_flags, *value_cols) for name in DIGEST}
    )


def prepend_key_hash(keys: Sequence[str]) -> list[Column | str]:
    """Return ``keys`` prefixed with their ``KEY_HASH`` to speed up sort-based grouping.

    The groups are unchanged. Spark's sorter compares full rows only when the eight-byte sort prefix ties, which it
    nearly always does for keys that start with a country or a date; leading with the hash halves the sort time.
    """
    return [xxhash64(*columns(keys)).alias(KEY_HASH), *columns(keys)]


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed date, and drop rows where it is null.

    Predicate pushdown would copy the expression into the filter and evaluate it twice. A generator prevents this.
    """
    return df.withColumn(name, explode(array(expr))).filter(column(name).isNotNull())
