"""Queries for the video dashboard, computed for all countries at once.

Rows are not deduplicated: a video counts once per row. Category names are joined after aggregating by id, so the
lookup join processes a few rows per country rather than the whole table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    struct,
    when,
)

from tarn.functions.numbers import mean_from_partials, partial_mean_aggs, sum_or_zero
from tarn.operators.box import box_statistics, find_outliers
from tarn.operators.peeling import remove_outliers_iteratively
from tarn.operators.ranking import top_per_group
from tarn.videos.columns import engagement_rate, publish_month, with_category_name

TOP_CHANNELS = 5
TOP_VIDEOS = 10


def video_summary(
    videos: DataFrame, categories: DataFrame, by: str = "country"
) -> DataFrame:
    """Return each group's row count, views, most frequent category (smallest name on ties) and mean engagement rate."""
    per_category_id = (
        videos.withColumn("rate", engagement_rate())
        .groupBy(by, "category_id")
        .agg(
            count("*").alias("rows"),
            F.sum("views").alias("views"),
            *partial_mean_aggs("rate"),
        )
    )
    per_category_name = (
        with_category_name(per_category_id, categories)
        .groupBy(by, "category_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows", "views", "rate_sum", "rate_count")
            )
        )
    )
    category_sort_key = when(
        col("category_name").isNotNull(), struct(-col("rows"), "category_name")
    )
    return per_category_name.groupBy(by).agg(
        F.sum("rows").alias("total_videos"),
        sum_or_zero("views").alias("total_views"),
        F.min(category_sort_key)["category_name"].alias("top_category"),
        mean_from_partials("rate").alias("avg_engagement_pct"),
    )


def category_stats(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the video count and mean views, likes and comments per country and category name.

    ``video_count`` counts rows with a non-null id. Each country's categories are sorted by it in descending order.
    """
    avg_metrics = {
        "avg_views": "views",
        "avg_likes": "likes",
        "avg_comments": "comment_count",
    }
    per_category_id = videos.groupBy("country", "category_id").agg(
        count("video_id").alias("video_count"),
        *(agg for metric in avg_metrics.values() for agg in partial_mean_aggs(metric)),
    )
    return (
        with_category_name(per_category_id, categories)
        .groupBy("country", "category_name")
        .agg(
            F.sum("video_count").alias("video_count"),
            *(
                mean_from_partials(metric).alias(name)
                for name, metric in avg_metrics.items()
            ),
        )
        .orderBy("country", desc("video_count"), asc_nulls_last("category_name"))
    )


def top_channels(videos: DataFrame, k: int = TOP_CHANNELS) -> DataFrame:
    """Return the top ``k`` channels per country by total views, breaking ties by title."""
    channels = videos.groupBy("country", "channel_title").agg(
        sum_or_zero("views").alias("total_views"),
        count("video_id").alias("video_count"),
    )
    return rank_channels(channels, k)


def rank_channels(channels: DataFrame, k: int = TOP_CHANNELS) -> DataFrame:
    """Compute ``top_channels`` from each channel's pre-aggregated ``total_views`` and ``video_count``."""
    top = _top_channels_by_views(channels, "channel_title", k)
    return top.select("country", "rank", "channel_title", "total_views", "video_count")


def monthly_trend(videos: DataFrame) -> DataFrame:
    """Count rows with an id per country and UTC publish month. Unparseable timestamps get a null month, sorted last."""
    return (
        videos.groupBy("country", publish_month().alias("month"))
        .agg(count("video_id").alias("video_count"))
        .orderBy("country", asc_nulls_last("month"))
    )


def top_videos_by_views(videos: DataFrame, k: int = TOP_VIDEOS) -> DataFrame:
    """Return the top ``k`` rows per country by views; ties go to the earlier row."""
    top = _top_rows(videos, "views", k)
    return top.select(
        "country", "rank", "row_ord", "video_id", "title", "channel_title", "views"
    )


def top_videos_by_engagement(videos: DataFrame, k: int = TOP_VIDEOS) -> DataFrame:
    """Return the top ``k`` rows per country by engagement rate, with no minimum view threshold."""
    top = _top_rows(_with_engagement_rate(videos), "engagement_rate", k)
    return top.select(
        "country", "rank", "row_ord", "video_id", "title", "views", "engagement_rate"
    )


def engagement_distribution(videos: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of engagement rates per country."""
    return box_statistics(_with_engagement_rate(videos), ["country"], "engagement_rate")


def engagement_outliers(
    videos: DataFrame, distribution: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose engagement rate is outside the fences of their country's ``engagement_distribution``."""
    rates = _with_engagement_rate(videos).select(
        "row_ord", "country", "video_id", "title", "engagement_rate"
    )
    return find_outliers(rates, ["country"], "engagement_rate", distribution)


def engagement_stats_without_outliers(videos: DataFrame) -> DataFrame:
    """Return the min, max and mean engagement rate per country after removing box plot outliers until none remain."""
    return remove_outliers_iteratively(
        _with_engagement_rate(videos), "country", "engagement_rate", ["row_ord"]
    ).withColumnsRenamed(
        {"min_value": "min_rate", "max_value": "max_rate", "mean_value": "mean_rate"}
    )


def results(videos: DataFrame, categories: DataFrame) -> dict[str, DataFrame]:
    """Return all dashboard results keyed by name. The quartiles, which two results share, are computed eagerly."""
    distribution = engagement_distribution(videos)
    return {
        "video_summary": video_summary(videos, categories),
        "category_stats": category_stats(videos, categories),
        "top_channels": top_channels(videos),
        "monthly_trend": monthly_trend(videos),
        "top_videos_by_views": top_videos_by_views(videos),
        "top_videos_by_engagement": top_videos_by_engagement(videos),
        "engagement_distribution": distribution,
        "engagement_outliers": engagement_outliers(videos, distribution),
    }


def build_panels(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute four metrics per country for ``all`` rows and for each ``category``, ``month`` and top ``channel``."""
    labels = {
        "all": lit(None).cast("string"),
        "category": col("category_name"),
        "month": publish_month(),
    }
    label_map = create_map(
        *(expr for panel, label in labels.items() for expr in (lit(panel), label))
    )

    def aggregate_metrics(labelled: DataFrame) -> DataFrame:
        return labelled.groupBy("country", "panel", "label").agg(
            count("*").alias("row_count"),
            count("video_id").alias("video_count"),
            sum_or_zero("views").alias("total_views"),
            avg(engagement_rate()).alias("avg_engagement_pct"),
        )

    panel_metrics = aggregate_metrics(
        with_category_name(videos, categories).select(
            "*", explode(label_map).alias("panel", "label")
        )
    )
    channel_metrics = aggregate_metrics(
        videos.withColumns({"panel": lit("channel"), "label": col("channel_title")})
    )
    return panel_metrics.union(
        _top_channels_by_views(channel_metrics, "label", TOP_CHANNELS).drop("rank")
    )


def _with_engagement_rate(videos: DataFrame) -> DataFrame:
    return videos.withColumn("engagement_rate", engagement_rate())


def _top_rows(videos: DataFrame, metric_col: str, k: int) -> DataFrame:
    return top_per_group(
        videos.filter(col(metric_col).isNotNull()),
        ["country"],
        [desc(metric_col), "row_ord"],
        k,
    )


def _top_channels_by_views(channels: DataFrame, title_col: str, k: int) -> DataFrame:
    return top_per_group(
        channels.filter(col(title_col).isNotNull()),
        ["country"],
        [desc("total_views"), title_col],
        k,
    )
