"""Batch jobs for a dataset's trending videos."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from tarn.sources.dataset import CATEGORIES, VIDEOS
from tarn.sources.lake import Lake
from tarn.videos import (
    categories,
    channels,
    columns,
    dashboard,
    estimates,
    lifecycle,
    models,
    tables,
)

TRAIN_BEFORE = date(2021, 5, 1)


def video_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's row count, views, most frequent category and mean engagement."""
    return dashboard.video_summary(
        VIDEOS.read(spark, data_dir), CATEGORIES.read(spark, data_dir)
    )


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video counts and mean views, likes and comments per country and category."""
    return dashboard.category_stats(
        VIDEOS.read(spark, data_dir), CATEGORIES.read(spark, data_dir)
    )


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five channels by views for each country."""
    return dashboard.top_channels(VIDEOS.read(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trending videos per country and publication month."""
    return dashboard.monthly_trend(VIDEOS.read(spark, data_dir))


def top_videos_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows by views for each country."""
    return dashboard.top_videos_by_views(VIDEOS.read(spark, data_dir))


def top_videos_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows by engagement rate for each country."""
    return dashboard.top_videos_by_engagement(VIDEOS.read(spark, data_dir))


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of each country's engagement rates."""
    return dashboard.engagement_distribution(VIDEOS.read(spark, data_dir))


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose engagement rate is a box plot outlier within their country."""
    return dashboard.engagement_outliers(VIDEOS.read(spark, data_dir))


def engagement_outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's mean engagement after iteratively removing outliers until none remain."""
    return dashboard.engagement_stats_without_outliers(VIDEOS.read(spark, data_dir))


def video_dashboard_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge the video rows, write every dashboard result, and return the dashboard panels."""
    videos_df = VIDEOS.read_as_stored(spark, data_dir)
    categories_df = CATEGORIES.read(spark, data_dir)
    return tables.refresh_dashboard(
        videos_df, categories_df, lake or Lake.temporary(spark)
    )


def first_load_by_country(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the raw video rows by country, including duplicates, and return a summary per country."""
    return tables.run_initial_load(
        VIDEOS.read_as_stored(spark, data_dir), lake or Lake.temporary(spark)
    )


def enrich_videos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write every video row with the dashboard's derived columns, and return those columns."""
    videos_df = VIDEOS.read_as_stored(spark, data_dir)
    enriched_df = columns.enrich(videos_df, CATEGORIES.read(spark, data_dir))
    stored_df = (lake or Lake.temporary(spark)).replace("enriched_videos", enriched_df)
    return stored_df.select(
        "row_ord",
        *(name for name in enriched_df.columns if name not in videos_df.columns)
    )


def category_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up categories across countries, with subtotals and a grand total."""
    return categories.country_rollup(
        VIDEOS.read(spark, data_dir), CATEGORIES.read(spark, data_dir)
    )


def top_tags_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags by video count for each category."""
    return categories.top_tags(
        VIDEOS.read(spark, data_dir), CATEGORIES.read(spark, data_dir)
    )


def channel_view_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's channels by views and compute their cumulative share."""
    return channels.view_share(VIDEOS.read(spark, data_dir))


def channel_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the titles that belong to the same channel and compute the channel's total views."""
    return channels.alias_groups(VIDEOS.read(spark, data_dir))


def video_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where and when each video trended, and its peak views."""
    return lifecycle.country_reach(VIDEOS.read(spark, data_dir))


def country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos shared by each pair of countries, and report where they trended first."""
    return lifecycle.country_overlap(VIDEOS.read(spark, data_dir))


def trending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's runs of consecutive trending days per country."""
    return lifecycle.trending_runs(VIDEOS.read(spark, data_dir))


def daily_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily view growth, ranked per country and day."""
    return lifecycle.daily_view_growth(VIDEOS.read(spark, data_dir))


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from publication to first trending date, per country and category."""
    return lifecycle.time_to_trend(
        VIDEOS.read(spark, data_dir), CATEGORIES.read(spark, data_dir)
    )


def approx_engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box plot statistics of engagement rates from quantile sketches, per country and overall."""
    return estimates.engagement_distribution(VIDEOS.read(spark, data_dir))


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct video and channel counts per country and month, with subtotals."""
    return estimates.distinct_videos(VIDEOS.read(spark, data_dir))


def approx_frequent_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which channels account for at least 0.5% of all trending rows."""
    return estimates.frequent_channels(VIDEOS.read(spark, data_dir))


def predict_video_category(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on videos before ``train_before``, and classify later videos and those with no category lookup match."""
    train_cutoff = datetime.combine(train_before, time(), timezone.utc)
    return models.predict_category(
        VIDEOS.read(spark, data_dir), CATEGORIES.read(spark, data_dir), train_cutoff
    )


def predict_next_day_views(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train a view growth model on dates before ``train_before``, and predict next-day views for later dates."""
    return models.predict_next_day_views(VIDEOS.read(spark, data_dir), train_before)
