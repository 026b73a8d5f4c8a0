"""Read and write the lake's country-partitioned video tables and materialized dashboard tables."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
)

from tarn.concurrency import map_concurrently
from tarn.functions.literals import sql_text
from tarn.functions.names import is_table_name
from tarn.ingest.feeds import COUNTRIES, VIDEO_FEED, country_table
from tarn.ingest.keyed_tables import read_as_rows
from tarn.operators.ranking import get_current_rows
from tarn.sources.dataset import VIDEOS
from tarn.sources.lake import Lake, TableName, TableNotFound
from tarn.videos import dashboard

COUNTRY_TABLE_COLUMN = "country_table"
"""Partition column for multi-country tables. Unlike a raw country code, it is never empty or mixed-case."""

MERGED_VIDEOS = "videos"


def with_country_table(videos: DataFrame) -> DataFrame:
    table_name = concat(lit(VIDEO_FEED.table_prefix), lower("country"), lit("videos"))
    return videos.withColumn(COUNTRY_TABLE_COLUMN, table_name)


def read_country(lake: Lake, table: str, country: str) -> DataFrame:
    """Read one country from a partitioned video table. Partition pruning skips the other countries' files."""
    return (
        lake.read(table)
        .filter(col(COUNTRY_TABLE_COLUMN) == country_table(country))
        .drop(COUNTRY_TABLE_COLUMN)
    )


def read_country_tables(lake: Lake, countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """Union the per-country tables into one video DataFrame for analysis, skipping countries with no table."""
    country_dfs = [
        read_as_rows(lake.read(country_table(country)), VIDEOS.file_columns).withColumn(
            "country", lit(country)
        )
        for country in map(str.upper, countries)
        if lake.exists(country_table(country))
    ]
    if not country_dfs:
        raise TableNotFound(f"The lake has no video table for {', '.join(countries)}")
    return reduce(DataFrame.unionByName, country_dfs)


def create_country_views(lake: Lake, table: TableName) -> list[str]:
    """Show each country of ``table`` under its own name, such as ``youtube_usvideos``, and return those names.

    No rows are copied. A code that makes no valid name, such as ``en-GB``, gets no view; ``read_country`` reads it.
    """
    df = lake.read(table)
    is_partitioned = COUNTRY_TABLE_COLUMN in df.columns
    filter_column = COUNTRY_TABLE_COLUMN if is_partitioned else "country"
    values_by_view = defaultdict(list)
    for (value,) in df.select(filter_column).distinct().collect():
        view = value if is_partitioned else country_table(value)
        if is_table_name(view):
            values_by_view[view].append(value)

    def create_view(view: str) -> None:
        condition = (
            f"{filter_column} IN ({', '.join(map(sql_text, values_by_view[view]))})"
        )
        lake.create_view(
            view,
            table,
            condition,
            without=COUNTRY_TABLE_COLUMN if is_partitioned else None,
        )

    map_concurrently(lake.spark, create_view, values_by_view)
    return list(values_by_view)


def overview_by_country(lake: Lake, table: TableName) -> DataFrame:
    """Return the lake overview plus a row per country in ``table``, with or without a view, counted in one scan."""
    country_counts = (
        with_country_table(lake.read(table)).groupBy(COUNTRY_TABLE_COLUMN).count()
    )
    return lake.overview(without=create_country_views(lake, table)).union(
        country_counts
    )


def run_initial_load(
    videos: DataFrame, lake: Lake, table: str = "raw_videos"
) -> DataFrame:
    """Write all rows unchanged, including duplicates, and return per-country statistics for the stored table."""
    stored = lake.replace(table, with_country_table(videos), COUNTRY_TABLE_COLUMN)
    create_country_views(lake, table)
    return stored.groupBy("country", col(COUNTRY_TABLE_COLUMN).alias("table_name")).agg(
        count("*").alias("row_count"),
        count_distinct("video_id").alias("distinct_videos"),
        count_if(col("video_id").isNull()).alias("null_ids"),
        F.min("row_ord").alias("first_row_ord"),
        F.max("row_ord").alias("last_row_ord"),
        F.sum("views").alias("total_views"),
    )


def refresh_dashboard(
    raw_videos: DataFrame, categories: DataFrame, lake: Lake
) -> DataFrame:
    """Deduplicate the raw videos, rebuild every dashboard table from that snapshot, and return the panels.

    All writes are staged first, so a failure leaves the existing tables intact and consistent with one another.
    """
    lake.stage(
        MERGED_VIDEOS,
        with_country_table(get_current_rows(raw_videos, VIDEOS.key)),
        COUNTRY_TABLE_COLUMN,
    )
    lake.replace_all(
        dashboard.results(lake.read_staged(MERGED_VIDEOS), categories),
        staged=[MERGED_VIDEOS],
    )
    return dashboard.build_panels(lake.read(MERGED_VIDEOS), categories)
