"""Validation and quarantine of video rows that would distort a merge or the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    when,
)

from tarn.functions.dates import iso_instant
from tarn.functions.names import columns
from tarn.sources.lake import Lake
from tarn.videos.columns import CORRUPTED_VIDEO_ID, trending_day, with_lookup_category

CLEAN_VIDEOS = "clean_videos"
QUARANTINED_VIDEOS = "quarantined_videos"


def with_failure_reasons(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the validation rules a row fails (empty for valid rows)."""
    counts = array("views", "likes", "comment_count")
    rules = {
        "bad_id": coalesce("video_id", lit("")).isin("", CORRUPTED_VIDEO_ID),
        "no_channel": coalesce("channel_title", lit("")) == "",
        "unknown_category": col("known_category").isNull(),
        "bad_publish_time": iso_instant(col("publish_time")).isNull(),
        "bad_trending_date": trending_day().isNull(),
        "missing_count": isnull("views") | isnull("likes") | isnull("comment_count"),
        "negative_count": array_min(counts) < 0,
        "zero_views": col("views") == 0,
    }
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return with_lookup_category(videos, categories).select(
        *columns(videos.columns), reasons.alias("reasons")
    )


def quarantine_invalid_rows(
    videos: DataFrame, categories: DataFrame, lake: Lake
) -> DataFrame:
    """Write valid and invalid rows to separate tables, and return the full invalid rows with failure reasons."""
    checked_df = with_failure_reasons(videos, categories)
    valid_df = checked_df.filter(col("reasons") == "")
    invalid_df = checked_df.filter(col("reasons") != "")
    lake.replace_all(
        {CLEAN_VIDEOS: valid_df.drop("reasons"), QUARANTINED_VIDEOS: invalid_df}
    )
    return lake.read(QUARANTINED_VIDEOS)
