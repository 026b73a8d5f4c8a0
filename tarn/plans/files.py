"""Jobs that process a dataset's archived CSV files: landing folder deliveries and user uploads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tarn.concurrency import map_concurrently
from tarn.epidemic.dashboard import build_panels
from tarn.epidemic.tables import read_loaded_rows
from tarn.ingest import file_reports, uploads
from tarn.ingest.feeds import EPIDEMIC_FEED, FEEDS, VIDEO_FEED
from tarn.ingest.keyed_tables import SOURCE, read_feed
from tarn.ingest.loader import load_deliveries
from tarn.ingest.row_tables import write_row_tables
from tarn.operators.profile import describe_tables
from tarn.plans.merges import BATCH_FROM
from tarn.quality.overview import preview_lake, profile_lake
from tarn.scratch import create_scratch_folder
from tarn.sources.dataset import (
    CATEGORIES,
    DELIVERIES,
    REGION_TOTALS,
    REQUESTS,
    VIDEO_FILE_COLUMNS,
    WORLD_DAYS,
)
from tarn.sources.lake import Lake
from tarn.videos.category_files import compare_with_lookup
from tarn.videos.dashboard import video_summary


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file would be loaded, ignored or rejected, with the reason."""
    return file_reports.validate_files(DELIVERIES.read(spark, data_dir))


def read_video_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed, unmerged records from all valid video files, with their source file and position."""
    records_df = file_reports.read_records(
        DELIVERIES.read(spark, data_dir), VIDEO_FEED, VIDEO_FILE_COLUMNS
    )
    return records_df.select(
        "file_id",
        "record_no",
        "video_id",
        "title",
        "tags",
        "description",
        "category_id",
        "views",
        "comments_disabled",
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries with added, removed or reordered columns."""
    return file_reports.detect_schema_drift(DELIVERIES.read(spark, data_dir))


def widened_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the widened column types that each table needs to hold all of its deliveries."""
    return file_reports.infer_widened_schemas(DELIVERIES.read(spark, data_dir))


def unchanged_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as new, modified or a byte-identical redelivery."""
    return file_reports.classify_redeliveries(DELIVERIES.read(spark, data_dir))


def category_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category names in each country's delivered JSON files with the lookup table."""
    return compare_with_lookup(
        DELIVERIES.read(spark, data_dir), CATEGORIES.read(spark, data_dir)
    )


def files_to_video_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load all video files into keyed tables and return summary metrics for each table."""
    lake = lake or Lake.temporary(spark)
    load_deliveries(DELIVERIES.read(spark, data_dir), lake, VIDEO_FEED)
    column_types = dict.fromkeys(
        ("category_id", "views", "likes", "comment_count"), "bigint"
    )
    return video_summary(
        read_feed(lake, VIDEO_FEED, column_types),
        CATEGORIES.read(spark, data_dir),
        by="table_name",
    )


def files_to_covid_dashboard(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load all epidemic files into keyed tables and build the dashboard panels from those tables."""
    lake = lake or Lake.temporary(spark)
    load_deliveries(DELIVERIES.read(spark, data_dir), lake, EPIDEMIC_FEED)
    return build_panels(
        read_loaded_rows(lake, REGION_TOTALS), read_loaded_rows(lake, WORLD_DAYS)
    )


def files_to_lake_profile(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load both feeds, then profile the row counts, types and missing values of every table in the lake."""
    lake = lake or Lake.temporary(spark)
    map_concurrently(
        spark,
        lambda feed: load_deliveries(DELIVERIES.read(spark, data_dir), lake, feed),
        FEEDS,
    )
    return profile_lake(lake)


def preview_lake_tables(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load both feeds, apply all upload and drop requests, and preview five rows of every table."""
    lake = lake or Lake.temporary(spark)
    map_concurrently(
        spark,
        lambda feed: load_deliveries(DELIVERIES.read(spark, data_dir), lake, feed),
        FEEDS,
    )
    uploads.apply_requests(REQUESTS.read(spark, data_dir), lake)
    return preview_lake(lake)


def files_to_row_tables(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write all delivered records, unmerged, to a new dataset's row tables and return load statistics per table."""
    target_dir = target_dir or str(create_scratch_folder(spark, "dataset"))
    return describe_tables(
        write_row_tables(DELIVERIES.read(spark, data_dir), target_dir),
        lambda df: df.agg(
            count("*").alias("row_count"),
            count_distinct("loaded_at").alias("loads"),
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        ),
    )


def incremental_video_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    batch_from: datetime = BATCH_FROM,
) -> DataFrame:
    """Load video files in two runs, split at ``batch_from``, and count the second run's merge outcomes per table."""
    lake = lake or Lake.temporary(spark)
    deliveries_df = DELIVERIES.read(spark, data_dir)
    for batch_filter in (
        col("arrived_at") < batch_from,
        col("arrived_at") >= batch_from,
    ):
        load_deliveries(deliveries_df.filter(batch_filter), lake, VIDEO_FEED)
    is_new, is_upserted = (
        col(f"{SOURCE}.{field}") >= batch_from
        for field in ("first.arrived_at", "arrived_at")
    )
    outcome_filters = {
        "kept": ~is_upserted,
        "updated": is_upserted & ~is_new,
        "inserted": is_new,
    }
    count_aggs = [
        count_if(cond).alias(outcome) for outcome, cond in outcome_filters.items()
    ]
    return read_feed(lake, VIDEO_FEED, {}).groupBy("table_name").agg(*count_aggs)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and report missing values for every uploaded file."""
    return uploads.infer_schemas(REQUESTS.read(spark, data_dir))


def preview_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records of every uploaded file, cell by cell."""
    return uploads.preview_requests(REQUESTS.read(spark, data_dir))


def import_csv(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Import uploaded files under their requested table names and report the result of each upload."""
    return uploads.import_uploads(
        REQUESTS.read(spark, data_dir), lake or Lake.temporary(spark)
    )


def manage_tables(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply all upload and drop requests, tracking the lake's tables and row counts after each request."""
    return uploads.apply_requests(
        REQUESTS.read(spark, data_dir), lake or Lake.temporary(spark)
    )
