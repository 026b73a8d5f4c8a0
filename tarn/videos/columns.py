"""Derived columns and row filters shared by the video analyses."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tarn.functions.dates import iso_instant, month_label, utc_day, year_day_month
from tarn.functions.numbers import percentage
from tarn.functions.rows import with_non_null_column

# Spreadsheet error value that replaced ids starting with a minus sign. Many different videos share it.
CORRUPTED_VIDEO_ID = "#NAME?"

# The platform's video category ids and their names. 23 and 34 share a name.
CATEGORY_NAMES = {
    1: "Film & Animation",
    2: "Autos & Vehicles",
    10: "Music",
    15: "Pets & Animals",
    17: "Sports",
    18: "Short Movies",
    19: "Travel & Events",
    20: "Gaming",
    21: "Videoblogging",
    22: "People & Blogs",
    23: "Comedy",
    24: "Entertainment",
    25: "News & Politics",
    26: "Howto & Style",
    27: "Education",
    28: "Science & Technology",
    29: "Nonprofits & Activism",
    30: "Movies",
    31: "Anime/Animation",
    32: "Action/Adventure",
    33: "Classics",
    34: "Comedy",
    35: "Documentary",
    36: "Drama",
    37: "Family",
    38: "Foreign",
    39: "Horror",
    40: "Sci-Fi/Fantasy",
    41: "Thriller",
    42: "Shorts",
    43: "Shows",
    44: "Trailers",
}


def standard_categories(spark: SparkSession) -> DataFrame:
    """Return ``CATEGORY_NAMES`` as the default lookup table for lakes that do not have their own."""
    return spark.createDataFrame(
        pa.table(
            {
                "category_id": list(CATEGORY_NAMES),
                "category_name": list(CATEGORY_NAMES.values()),
            }
        )
    )


def with_lookup_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``known_category``: the lookup name for ``category_id``, or null if there is no match.

    No broadcast hint is used; Spark broadcasts the lookup automatically based on its size.
    """
    lookup = categories.select(
        "category_id", col("category_name").alias("known_category")
    )
    return df.join(lookup, "category_id", "left")


def with_category_name(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name`` from the lookup, falling back to the id as a string. A null id gives a null name."""
    name = coalesce("known_category", col("category_id").cast("string"))
    return (
        with_lookup_category(df, categories)
        .withColumn("category_name", name)
        .drop("known_category")
    )


def engagement_rate() -> Column:
    """Return likes plus comments as a percentage of views, or null if a count is missing or there are no views."""
    return percentage(col("likes").cast("double") + col("comment_count"), "views")


def publish_day() -> Column:
    return utc_day(iso_instant(col("publish_time")))


def publish_month() -> Column:
    return month_label(publish_day())


def trending_day() -> Column:
    return year_day_month(col("trending_date"))


def has_valid_id() -> Column:
    """Check whether ``video_id`` identifies a single video. A null id gives null, which filters treat as false."""
    return col("video_id") != CORRUPTED_VIDEO_ID


def valid_id() -> Column:
    return when(has_valid_id(), col("video_id"))


def valid_trending_rows(videos: DataFrame) -> DataFrame:
    """Return the rows with a valid video id and trending date, adding the parsed ``trending_day``."""
    return with_non_null_column(
        videos.filter(has_valid_id()), "trending_day", trending_day()
    )


def enrich(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category name, parsed dates and engagement rate to every row. Malformed values parse to null."""
    return (
        with_category_name(videos, categories)
        .select(
            *videos.columns,
            "category_name",
            iso_instant(col("publish_time")).alias("published_at")
        )
        .withColumns(
            {
                "publish_month": month_label(utc_day(col("published_at"))),
                "trending_day": trending_day(),
                "engagement_rate": engagement_rate(),
            }
        )
    )
