"""Trending video lifecycle metrics: country reach, time to trend, trending duration and view growth.

Rows are deduplicated by video, country and day before per-video window functions run, so a heavily duplicated
video cannot produce a window partition too large for one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    explode,
    lag,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tarn.operators.joins import broadcast_if_small
from tarn.operators.ordered import rank_descending
from tarn.operators.ranking import first_per_key
from tarn.operators.series import daily_window, get_current_daily_rows
from tarn.scratch import checkpoint
from tarn.videos.columns import (
    has_valid_id,
    publish_day,
    valid_trending_rows,
    trending_day,
    with_category_name,
)

VIDEO_KEY = ["country", "video_id"]
VIDEO_DAY_KEY = [*VIDEO_KEY, "trending_day"]


def trending_series(videos: DataFrame) -> DataFrame:
    """Return the current row per valid video id, country and valid ``trending_day``, adding a numeric ``day_no``."""
    return get_current_daily_rows(
        videos.filter(has_valid_id()), VIDEO_KEY, "trending_day", trending_day()
    )


def country_reach(videos: DataFrame) -> DataFrame:
    """Summarize each video's trending countries and days, first trending country and peak views."""
    countries = sort_array(collect_set("country"))
    return (
        valid_trending_rows(videos)
        .groupBy("video_id")
        .agg(
            size(countries).alias("country_count"),
            array_join(countries, ",").alias("countries"),
            F.min("trending_day").alias("first_day"),
            F.max("trending_day").alias("last_day"),
            size(collect_set("trending_day")).alias("trending_days"),
            F.min(struct("trending_day", "country"))["country"].alias("first_country"),
            F.max("views").alias("peak_views"),
        )
    )


def country_overlap(videos: DataFrame) -> DataFrame:
    """For each country pair, compute the shared video count, Jaccard index and how many trended first in each.

    Videos are first aggregated by route, the order in which they started trending across countries. Only the
    distinct routes, whose count is bounded regardless of video volume, are then exploded into country pairs.
    """
    first_trending_days = (
        valid_trending_rows(videos)
        .groupBy(*VIDEO_KEY)
        .agg(F.min("trending_day").alias("day"))
    )
    sorted_days = sort_array(col("stops.day"))

    def rank_country(entry: Column) -> Column:
        return struct(
            entry["country"].alias("country"),
            array_position(sorted_days, entry["day"]).alias("place"),
        )

    route_counts = checkpoint(
        first_trending_days.groupBy("video_id")
        .agg(sort_array(collect_list(struct("country", "day"))).alias("stops"))
        .groupBy(transform("stops", rank_country).alias("route"))
        .agg(count("*").alias("videos"))
    )
    exploded_routes = route_counts.select("*", posexplode("route").alias("index", "a"))
    country_counts = broadcast_if_small(
        exploded_routes.groupBy("a.country").agg(F.sum("videos"))
    )

    def count_videos_if(condition: Column) -> Column:
        return F.sum(when(condition, col("videos")).otherwise(0))

    rank_a = col("a.place")
    rank_b = col("b.place")
    shared_count = col("shared_videos")
    return (
        exploded_routes.withColumn(
            "b", explode(F.slice("route", col("index") + 2, size("route")))
        )
        .groupBy(
            col("a.country").alias("country_a"), col("b.country").alias("country_b")
        )
        .agg(
            F.sum("videos").alias("shared_videos"),
            count_videos_if(rank_a < rank_b).alias("a_first"),
            count_videos_if(rank_a > rank_b).alias("b_first"),
            count_videos_if(rank_a == rank_b).alias("same_day"),
        )
        .join(country_counts.toDF("country_a", "size_a"), "country_a")
        .join(country_counts.toDF("country_b", "size_b"), "country_b")
        .withColumn(
            "jaccard", shared_count / (col("size_a") + col("size_b") - shared_count)
        )
        .select(
            "country_a",
            "country_b",
            "shared_videos",
            "jaccard",
            "a_first",
            "b_first",
            "same_day",
        )
    )


def trending_runs(videos: DataFrame) -> DataFrame:
    """Return runs of consecutive trending days per video and country, with the preceding gap as ``days_away``."""
    window = daily_window(VIDEO_KEY)
    return (
        trending_series(videos)
        .withColumn(
            "away", nullif(col("day_no") - lag("day_no").over(window) - 1, lit(0))
        )
        .withColumn("run_no", count("away").over(window).cast("int") + 1)
        .groupBy(*VIDEO_KEY, "run_no")
        .agg(
            F.min("trending_day").alias("first_day"),
            F.max("trending_day").alias("last_day"),
            count("*").cast("int").alias("run_days"),
            F.max("away").alias("days_away"),
        )
    )


def daily_view_growth(videos: DataFrame) -> DataFrame:
    """Compute views gained since each video's previous trending day, ranked by daily rate per country and day."""
    window = daily_window(VIDEO_KEY)
    view_growth = (
        trending_series(videos)
        .filter(col("views") >= 0)
        .select(
            *VIDEO_DAY_KEY,
            datediff("trending_day", lag("trending_day").over(window)).alias(
                "gap_days"
            ),
            (col("views") - lag("views").over(window)).alias("views_gained"),
        )
        .dropna(subset="gap_days")
        .withColumn("views_per_day", col("views_gained") / col("gap_days"))
    )
    # Ranking samples its input before sorting, so checkpoint to avoid running the window sort twice.
    return rank_descending(
        checkpoint(view_growth),
        ["country", "trending_day"],
        "views_per_day",
        spread_by="video_id",
    )


def time_to_trend(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the mean, median, p90 and maximum days from publication to first trending, per country and category.

    Videos with no parseable publish time, or published after they trended, are excluded. Percentiles are
    exact and computed from a histogram with one-day bins.
    """
    group_columns = ["country", "category_name"]
    trend_delays = (
        first_per_key(
            valid_trending_rows(videos), VIDEO_KEY, ["trending_day", "row_ord"]
        )
        .withColumn("wait", datediff("trending_day", publish_day()))
        .filter(col("wait") >= 0)
    )
    group_window = Window.partitionBy(*group_columns)
    histogram = (
        with_category_name(trend_delays, categories)
        .groupBy(*group_columns, "wait")
        .count()
        .withColumn("so_far", F.sum("count").over(group_window.orderBy("wait")))
        .withColumn("all", F.sum("count").over(group_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("all") * percent, col("wait")))

    return histogram.groupBy(*group_columns).agg(
        F.sum("count").alias("videos"),
        (F.sum(col("wait") * col("count")) / F.sum("count")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("wait").alias("max_days"),
    )
