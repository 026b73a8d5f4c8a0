"""Daily time series built from ingested rows, for both locations and videos.

A series has one row per day. Any window over a series is therefore bounded by the number of calendar days, even if
its key accounts for a third of all input rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, unix_date

from tarn.functions.rows import prepend_key_hash, with_non_null_column
from tarn.operators.groups import repartition_by_group
from tarn.operators.ranking import get_current_rows, latest_first_order


def get_current_daily_rows(
    df: DataFrame, series_keys: Sequence[str], date_col: str, date_expr: Column
) -> DataFrame:
    """Return the current row per series and non-null date, adding the date as ``date_col`` and the integer ``day_no``.

    The output is already partitioned and sorted for ``daily_window``, so those windows need no extra shuffle or sort.
    """

    def deduplicate(skewed_df: DataFrame) -> DataFrame:
        return get_current_rows(
            with_non_null_column(skewed_df, date_col, date_expr),
            [*series_keys, date_col],
        ).drop(date_col)

    dated_df = with_non_null_column(
        repartition_by_group(df, series_keys, deduplicate), date_col, date_expr
    ).withColumn("day_no", unix_date(date_col))
    previous_day_no = lag("day_no").over(
        daily_window(series_keys).orderBy("day_no", *latest_first_order())
    )
    return (
        dated_df.withColumn("_repeats", previous_day_no.eqNullSafe(col("day_no")))
        .filter("NOT _repeats")
        .drop("_repeats")
    )


def daily_window(series_keys: Sequence[str]) -> WindowSpec:
    """Return a window over each series, ordered by day. Range frames count calendar days, including missing ones."""
    return Window.partitionBy(*prepend_key_hash(series_keys)).orderBy("day_no")
