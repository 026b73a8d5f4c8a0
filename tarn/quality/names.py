"""Detection of spelling variants in name columns.

Merges and reports use exact string matching, so a region or channel with two spellings becomes two keys, and its
metrics are split or double-counted.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, struct, trim

from tarn.functions.names import columns
from tarn.operators.joins import with_group_summary
from tarn.operators.profile import union_table_results
from tarn.scratch import checkpoint


def find_spelling_variants(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Find values within a column that differ only by case, leading or trailing spaces, or Unicode form.

    Tables are given as ``name: (df, text columns)``. Each ``spelling`` is returned with its ``row_count``, the number
    of ``spellings`` in its group, and the ``usual_spelling``: the most frequent one, or the smallest in case of a tie.
    """
    column_keys = ["table_name", "column_name"]
    spelling_counts = union_table_results(
        {
            table_name: _count_spellings(df, column_names)
            for table_name, (df, column_names) in tables.items()
        }
    )
    normalized_df = checkpoint(
        spelling_counts.withColumn("folded", _normalize_spelling(col("spelling")))
    )
    most_frequent = F.min(struct(-col("row_count"), "spelling"))["spelling"]
    aggregations = [
        count("*").alias("spellings"),
        most_frequent.alias("usual_spelling"),
    ]
    return with_group_summary(
        normalized_df, [*column_keys, "folded"], aggregations, min_rows=2
    ).drop("folded")


def _count_spellings(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    unpivoted_df = df.unpivot(
        [], columns(column_names), "column_name", "spelling"
    ).dropna(subset="spelling")
    return unpivoted_df.groupBy("column_name", "spelling").agg(
        count("*").alias("row_count")
    )


def _normalize_spelling(spelling: Column) -> Column:
    """Trim, NFD-normalise and lowercase a spelling.

    Uses an Arrow UDF because Spark has no Unicode normalisation function. It receives each distinct spelling only once.
    """

    @arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pc.utf8_lower(pc.utf8_normalize(texts, "NFD"))

    return normalize(trim(spelling))
