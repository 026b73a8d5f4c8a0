"""Profiling and data quality jobs for a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from tarn.concurrency import map_concurrently
from tarn.operators import profile
from tarn.quality import epidemic, keys, videos
from tarn.quality.names import find_spelling_variants
from tarn.sources.dataset import (
    CATEGORIES,
    COUNTY_DAYS,
    DELIVERY_COLUMNS,
    EPIDEMIC_TABLES,
    PROVINCE_DAYS,
    REGION_DAYS,
    REGION_TOTALS,
    ROW_TABLES,
    VIDEOS,
    Table,
)
from tarn.sources.lake import HiddenTableName, Lake
from tarn.videos.tables import overview_by_country

SAMPLE_ROWS = 10_000

# Name columns used as merge or grouping keys in each table.
_NAME_COLUMNS = {
    VIDEOS: ("channel_title",),
    REGION_TOTALS: ("country_region",),
    REGION_DAYS: ("country_region",),
    PROVINCE_DAYS: ("country_region", "province_state"),
    COUNTY_DAYS: ("county", "state_name"),
}


def lake_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dataset as a lake, with one video table per country, and return row counts. No data is copied."""
    lake = Lake.temporary(spark)
    all_videos = HiddenTableName(VIDEOS.name)
    paths = {
        all_videos: VIDEOS.path(data_dir),
        **{table.name: table.path(data_dir) for table in EPIDEMIC_TABLES},
    }
    map_concurrently(spark, lambda name: lake.attach(name, paths[name]), paths)
    return overview_by_country(lake, all_videos)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of every column in each row table."""
    return profile.describe_tables(
        _read_row_tables(spark, data_dir), profile.profile_table
    )


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each row table as JSON."""
    return profile.describe_tables(
        _read_row_tables(spark, data_dir),
        lambda df: profile.as_json(profile.preview(df, order_by="row_ord"), "row_ord"),
    )


def approx_profile_from_sample(
    spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Estimate every column's null rate from a reproducible random sample of each row table."""

    def sample_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, profile.sample_from_files(
            table.read_as_stored(spark, data_dir), sample_rows, "row_ord"
        )

    return profile.describe_tables(
        dict(map_concurrently(spark, sample_table, ROW_TABLES)), profile.profile_table
    ).select(
        "table_name",
        "column_name",
        col("row_count").alias("sample_rows"),
        try_divide("null_count", "row_count").alias("null_share"),
    )


def column_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count, range and most frequent value of every video column."""
    return profile.value_profile(
        VIDEOS.read_as_stored(spark, data_dir).drop(*DELIVERY_COLUMNS)
    )


def key_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logical key violations in each row table."""
    table_dfs = _read_row_tables(spark, data_dir)
    return profile.union_table_results(
        {
            table.name: keys.count_key_violations(table_dfs[table.name], table.key)
            for table in ROW_TABLES
        }
    )


def lookalike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of channel and place names, which merges and reports treat as separate keys."""
    return find_spelling_variants(
        {
            table.name: (table.read(spark, data_dir), column_names)
            for table, column_names in _NAME_COLUMNS.items()
        }
    )


def batch_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video rows dropped by deduplication within a load, each with a reference to the retained row."""
    return keys.find_duplicates_within_loads(
        VIDEOS.read_as_stored(spark, data_dir), VIDEOS.key
    )


def validate_video_rows(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Split video rows into clean and quarantine tables, and return the quarantined rows with failure reasons."""
    videos_df = VIDEOS.read_as_stored(spark, data_dir)
    categories_df = CATEGORIES.read(spark, data_dir)
    return videos.quarantine_invalid_rows(
        videos_df, categories_df, lake or Lake.temporary(spark)
    ).select("row_ord", *VIDEOS.key, "reasons")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays, in days after the report date, for each epidemic series."""
    series_tables = (REGION_DAYS, PROVINCE_DAYS, COUNTY_DAYS)
    return epidemic.late_arrivals(
        {
            table.name: (table.read(spark, data_dir), table.key)
            for table in series_tables
        }
    )


def reconcile_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions and dates where the province totals do not match the region table."""
    return epidemic.reconcile_provinces(
        PROVINCE_DAYS.read(spark, data_dir), REGION_DAYS.read(spark, data_dir)
    )


def _read_row_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(
        map_concurrently(
            spark,
            lambda table: (table.name, table.read_as_stored(spark, data_dir)),
            ROW_TABLES,
        )
    )
