"""Column profiles, sample rows and control totals for a lake's tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode_outer,
    size,
    zeroifnull,
)

from tarn.concurrency import map_concurrently
from tarn.functions.names import column
from tarn.functions.text_values import convert
from tarn.ingest.feeds import VIDEO_FEED
from tarn.ingest.keyed_tables import TableShape, drop_lineage
from tarn.operators.profile import (
    PREVIEW_ROWS,
    preview,
    profile_table,
    row_json,
    union_table_results,
)
from tarn.sources.dataset import CSV_HEADER_BY_COLUMN, REGION_TOTALS
from tarn.sources.lake import Lake

_PROFILE_SCHEMA = "table_name string, column_name string, column_no int, data_type string, row_count bigint, null_count bigint"
_PREVIEW_SCHEMA = "table_name string, sample_no int, origin string, row_count bigint, column_count int, row_json string"
_CONTROL_TOTALS_SCHEMA = (
    "table_name string, row_count bigint, null_cells bigint, count_total double"
)


def profile_lake(lake: Lake) -> DataFrame:
    """Apply ``profile_table`` to every table listed in the lake, in a single query."""
    return _describe_lake_tables(
        lake, lambda _, table_df: profile_table(drop_lineage(table_df)), _PROFILE_SCHEMA
    )


def preview_lake(lake: Lake, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``n`` arbitrary rows of each listed table as JSON, with the table's size and ``origin``.

    ``origin`` is ``feed`` for feed tables and ``upload`` otherwise. An empty table yields one row with ``sample_no`` 0.
    """

    def preview_table(_: str, table_df: DataFrame) -> DataFrame:
        data_df = drop_lineage(table_df)
        samples = preview(data_df, n).agg(collect_list(row_json()).alias("samples"))
        return samples.select(
            posexplode_outer("samples").alias("index", "row_json")
        ).select(
            coalesce(col("index") + 1, lit(0)).alias("sample_no"),
            lit("feed" if TableShape.of(table_df.schema) else "upload").alias("origin"),
            data_df.agg(count("*")).scalar().alias("row_count"),
            lit(len(data_df.columns)).alias("column_count"),
            "row_json",
        )

    return _describe_lake_tables(lake, preview_table, _PREVIEW_SCHEMA)


def control_totals(lake: Lake) -> DataFrame:
    """Return each table's row count, null count and ``count_total``, for reconciling two states of a lake.

    ``count_total`` is the sum of the table's main metric (views or cases), or null if it has no numeric values.
    """

    def compute_totals(table_name: str, table_df: DataFrame) -> DataFrame:
        data_df = drop_lineage(table_df)
        shape = TableShape.of(table_df.schema)
        cases_header = CSV_HEADER_BY_COLUMN[
            "total_cases" if table_name == REGION_TOTALS.name else "confirmed"
        ]
        metric_header = (
            "views" if shape and shape.folder == VIDEO_FEED.folder else cases_header
        )
        metric_col = shape.column_names.get(metric_header) if shape else metric_header
        dtypes = dict(data_df.dtypes)
        metric = (
            convert(column(metric_col), dtypes[metric_col], "double")
            if metric_col in dtypes
            else lit(None).cast("double")
        )
        nulls_per_row = size(
            array_remove(
                array(*(column(name).isNull() for name in data_df.columns)), False
            )
        )
        return data_df.agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum(nulls_per_row)).alias("null_cells"),
            F.sum(metric).alias("count_total"),
        )

    return _describe_lake_tables(lake, compute_totals, _CONTROL_TOTALS_SCHEMA)


def _describe_lake_tables(
    lake: Lake, describe: Callable[[str, DataFrame], DataFrame], schema: str
) -> DataFrame:
    table_names = lake.tables()
    if not table_names:
        return lake.spark.createDataFrame([], schema)
    return union_table_results(
        dict(
            zip(
                table_names,
                map_concurrently(
                    lake.spark,
                    lambda name: describe(name, lake.read(name)),
                    table_names,
                ),
            )
        )
    )
