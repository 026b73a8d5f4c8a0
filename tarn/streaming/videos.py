"""Streaming jobs over video rows. Results are independent of batch boundaries, arrival order and restarts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.numbers import mean_from_partials, partial_mean_aggs, or_zero
from tarn.functions.rows import with_non_null_column
from tarn.ingest.row_batches import upsert_with_totals
from tarn.sources.dataset import VIDEOS
from tarn.sources.lake import Lake
from tarn.sources.segments import MergeRule
from tarn.streaming.runner import publish_aggregate, start
from tarn.videos import dashboard
from tarn.videos.columns import has_valid_id, trending_day, with_category_name

LIVE_TOP_CHANNELS = "live_top_channels"
VIDEO_REGISTER = "video_register"
CATEGORY_WINDOWS = "category_windows"
WINDOW_DAYS = 7

_FIRST_SEEN_MERGE_RULE = MergeRule(
    ["video_id"],
    precedence=["~unix_micros(first_seen)", "~first_row_ord"],
    combined={"last_seen": "max(last_seen)", "sightings": "sum(sightings)"},
)


def top_channels(
    videos: DataFrame,
    lake: Lake,
    k: int = dashboard.TOP_CHANNELS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``LIVE_TOP_CHANNELS`` from each video's latest row, attributing views to its current channel title.

    The ranking is computed from stored per-channel totals, to which each batch applies its deltas.
    """
    measures = {
        "total_views": or_zero("views"),
        "video_count": col("video_id").isNotNull().cast("int"),
    }

    def update_ranking(batch: DataFrame, batch_id: int) -> None:
        totals = upsert_with_totals(
            lake,
            LIVE_TOP_CHANNELS,
            batch,
            batch_id,
            VIDEOS.key,
            ["country", "channel_title"],
            measures,
        )
        lake.replace(LIVE_TOP_CHANNELS, dashboard.rank_channels(totals, k))

    projected = videos.select(
        "row_ord", "loaded_at", *VIDEOS.key, "channel_title", "views"
    )
    return start(projected, lake, LIVE_TOP_CHANNELS, update_ranking, every)


def register_videos(
    videos: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain ``VIDEO_REGISTER``: each video's first and last occurrence and occurrence count across all countries.

    Ids never expire, so they are stored in a table rather than in executor memory as streaming state. Each batch is
    merged without reading existing rows. Counting is not idempotent, so replayed batches are skipped.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        lake.merge(
            VIDEO_REGISTER,
            _FIRST_SEEN_MERGE_RULE.reduce(batch),
            _FIRST_SEEN_MERGE_RULE,
            batch_id,
        )

    occurrences = videos.filter(has_valid_id()).select(
        "video_id",
        col("loaded_at").alias("first_seen"),
        col("row_ord").alias("first_row_ord"),
        col("country").alias("first_country"),
        col("views").alias("first_views"),
        col("loaded_at").alias("last_seen"),
        lit(1).alias("sightings"),
    )
    return start(occurrences, lake, VIDEO_REGISTER, merge_batch, every)


def category_windows(
    videos: DataFrame,
    categories: DataFrame,
    lake: Lake,
    days: int = WINDOW_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``CATEGORY_WINDOWS``: video counts and mean views per country and category in sliding windows of days.

    The state holds one partial aggregate per day, country and category. Only these aggregates, not the input rows,
    are exploded into the windows that cover their day.
    """
    daily_totals = (
        with_non_null_column(videos, "day", trending_day())
        .groupBy("day", "country", "category_id")
        .agg(count("video_id").alias("video_count"), *partial_mean_aggs("views"))
    )

    def aggregate_windows(state: DataFrame) -> DataFrame:
        return (
            with_category_name(state, categories)
            .withColumn(
                "window_start",
                explode(array(*(date_sub("day", offset) for offset in range(days)))),
            )
            .groupBy("window_start", "country", "category_name")
            .agg(
                F.sum("video_count").alias("video_count"),
                mean_from_partials("views").alias("avg_views"),
            )
        )

    return publish_aggregate(
        daily_totals, lake, CATEGORY_WINDOWS, aggregate_windows, every
    )
