"""Compare video categories across countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    split,
    try_divide,
)

from tarn.functions.numbers import sum_or_zero
from tarn.operators.ranking import top_per_group
from tarn.videos.columns import has_valid_id, valid_id, with_category_name

TOP_TAGS = 10
_NO_TAGS = "[none]"
# Aggregation levels of a cube over country and category, indexed by grouping id.
_GRAINS = ["country_category", "country", "category", "all"]


def country_rollup(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate row counts, distinct videos and views by country and category, with both subtotals and a grand total.

    ``grain`` distinguishes subtotals from the null category. Rows are pre-aggregated per video before the cube
    expands them.
    """
    per_video = videos.groupBy(
        "country", "category_id", valid_id().alias("video_id")
    ).agg(
        count("*").alias("rows"),
        F.sum("views").alias("views"),
        count("views").alias("rows_with_views"),
    )
    return (
        with_category_name(per_video, categories)
        .cube("country", "category_name")
        .agg(
            get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
            F.sum("rows").alias("row_count"),
            count_distinct("video_id").alias("distinct_videos"),
            sum_or_zero("views").alias("total_views"),
            try_divide(F.sum("views"), F.sum("rows_with_views")).alias("avg_views"),
        )
        .select(
            "grain",
            "country",
            "category_name",
            "row_count",
            "distinct_videos",
            "total_views",
            "avg_views",
        )
    )


def top_tags(videos: DataFrame, categories: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """Return the top ``k`` tags per category by distinct video count, breaking ties by tag.

    A video repeats its tags on every trending day, so its tag lists are deduplicated before they are split.
    """
    tag_lists = (
        videos.filter(has_valid_id())
        .select("video_id", "category_id", "tags")
        .distinct()
    )
    tag_counts = (
        with_category_name(tag_lists, categories)
        .select(
            "category_name", "video_id", explode(split("tags", r"\|")).alias("piece")
        )
        .withColumn("tag", btrim("piece", lit('" ')))
        .filter(~col("tag").isin("", _NO_TAGS))
        .groupBy("category_name", "tag")
        .agg(count_distinct("video_id").alias("videos"))
    )
    top = top_per_group(tag_counts, ["category_name"], [desc("videos"), "tag"], k)
    return top.select("category_name", "rank", "tag", "videos")
