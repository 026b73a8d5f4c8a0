"""Streaming jobs that process all available data in a source table and return the table they maintain.

Rerunning a job with the same ``lake`` resumes from its checkpoint and reads only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarn.epidemic.tables import read_loaded_records
from tarn.ingest.feeds import EPIDEMIC_FEED
from tarn.ingest.keyed_tables import SOURCE, read_feed
from tarn.sources.dataset import (
    CATEGORIES,
    COUNTY_DAYS,
    DELIVERIES,
    REGION_DAYS,
    VIDEOS,
)
from tarn.sources.lake import Lake
from tarn.streaming import deliveries, epidemic, videos


def stream_ingest_videos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge incoming video files into the keyed tables and return each video with its source file and record."""
    lake = lake or Lake.temporary(spark)
    deliveries.ingest_files(DELIVERIES.stream(spark, data_dir), lake).awaitTermination()
    column_types = {"video_id": "string", "title": "string", "views": "bigint"}
    stored_df = read_feed(lake, deliveries.DECLARED_VIDEO_FEED, column_types)
    return stored_df.select(
        "table_name",
        "video_id",
        f"{SOURCE}.file_id",
        f"{SOURCE}.record_no",
        "title",
        "views",
    )


def stream_ingest_covid_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge incoming epidemic files into the keyed tables, widening types as needed; return the stored records."""
    lake = lake or Lake.temporary(spark)
    read_history = partial(DELIVERIES.read, spark, data_dir)
    deliveries.ingest_files(
        DELIVERIES.stream(spark, data_dir), lake, EPIDEMIC_FEED, history=read_history
    ).awaitTermination()
    return read_loaded_records(lake)


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Group deliveries into sessions by file name to reveal gaps in a feed."""
    lake = lake or Lake.temporary(spark)
    deliveries.monitor_sessions(
        DELIVERIES.stream(spark, data_dir), lake
    ).awaitTermination()
    return lake.read(deliveries.DELIVERY_SESSIONS)


def stream_ingest_covid(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update the county table, accepting arbitrarily late revisions."""
    lake = lake or Lake.temporary(spark)
    epidemic.ingest_counties(
        COUNTY_DAYS.stream(spark, data_dir), lake
    ).awaitTermination()
    stored_df = lake.read(epidemic.CURRENT_COUNTY_DAYS)
    return stored_df.select(
        *COUNTY_DAYS.key, "row_ord", "loaded_at", "confirmed", "deaths"
    )


def stream_daily_trend(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update the global daily trend from the regional reports."""
    lake = lake or Lake.temporary(spark)
    epidemic.daily_trend(REGION_DAYS.stream(spark, data_dir), lake).awaitTermination()
    return lake.read(epidemic.LIVE_DAILY_TREND)


def stream_top_channels(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update the top five channels by views for each country."""
    lake = lake or Lake.temporary(spark)
    videos.top_channels(VIDEOS.stream(spark, data_dir), lake).awaitTermination()
    return lake.read(videos.LIVE_TOP_CHANNELS)


def stream_new_videos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Track when each video was first and last seen."""
    lake = lake or Lake.temporary(spark)
    videos.register_videos(VIDEOS.stream(spark, data_dir), lake).awaitTermination()
    register_df = lake.read(videos.VIDEO_REGISTER)
    return register_df.select(
        "video_id",
        "first_seen",
        "first_country",
        "first_views",
        "last_seen",
        "sightings",
    )


def stream_category_windows(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update category statistics over seven-day sliding windows on the trending date."""
    lake = lake or Lake.temporary(spark)
    videos.category_windows(
        VIDEOS.stream(spark, data_dir), CATEGORIES.read(spark, data_dir), lake
    ).awaitTermination()
    return lake.read(videos.CATEGORY_WINDOWS)
