"""Checks for logical key violations in ingested rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, when

from tarn.functions.names import column, columns
from tarn.functions.numbers import or_zero, sum_or_zero, varies
from tarn.functions.rows import DIGEST, with_digest
from tarn.operators.joins import with_group_summary
from tarn.scratch import checkpoint
from tarn.sources.dataset import DELIVERY_COLUMNS


def count_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with counts of null keys, duplicate keys, and keys whose rows have conflicting values."""
    key_stats = (
        with_digest(df, ignore=[*DELIVERY_COLUMNS, *keys])
        .groupBy(*columns(keys))
        .agg(
            count("*").alias("_rows"),
            reduce(or_, map(varies, DIGEST)).alias("_conflicts"),
        )
    )
    has_null_key = reduce(or_, (column(key).isNull() for key in keys))
    return key_stats.agg(
        sum_or_zero("_rows").alias("row_count"),
        count("*").alias("distinct_keys"),
        sum_or_zero(when(has_null_key, col("_rows"))).alias("null_key_rows"),
        count_if(col("_rows") > 1).alias("repeated_keys"),
        count_if("_conflicts").alias("conflicting_keys"),
        or_zero(F.max("_rows")).alias("max_key_rows"),
    )


def find_duplicates_within_loads(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all but the first row for each load and key, flagging exact duplicates of that first row."""
    group_keys = ["loaded_at", *keys]
    digests = checkpoint(
        with_digest(df, ignore=["row_ord", *group_keys]).select(
            "row_ord", *columns(group_keys), *DIGEST
        )
    )
    first_row_digest = [
        min_by(digest_col, "row_ord").alias(f"_kept{digest_col}")
        for digest_col in DIGEST
    ]
    is_exact_copy = reduce(
        and_, (col(digest_col) == col(f"_kept{digest_col}") for digest_col in DIGEST)
    )
    return (
        with_group_summary(
            digests,
            group_keys,
            [F.min("row_ord").alias("kept_row_ord"), *first_row_digest],
            min_rows=2,
        )
        .filter(col("row_ord") != col("kept_row_ord"))
        .select(
            "row_ord",
            *columns(group_keys),
            "kept_row_ord",
            is_exact_copy.alias("is_exact_copy"),
        )
    )
