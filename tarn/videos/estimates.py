"""Approximate aggregations with bounded error, computed from fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from tarn.functions.dates import month_label
from tarn.functions.rows import with_non_null_column
from tarn.operators.box import box_statistics
from tarn.operators.sketching import limit_sketch_tasks
from tarn.videos.columns import engagement_rate, valid_id, trending_day

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def engagement_distribution(videos: DataFrame) -> DataFrame:
    """Compute box plot statistics of engagement rates per country, plus an overall row with a null country.

    Quartiles are observed values with a rank error of at most 0.01% of the row count.
    """
    country_or_total = explode(array("country", lit(None)))
    rates = videos.select(
        country_or_total.alias("country"), engagement_rate().alias("rate")
    )
    return box_statistics(rates, ["country"], "rate", exact=False)


def distinct_videos(videos: DataFrame) -> DataFrame:
    """Estimate distinct video and channel counts per country and trending month. Null keys mark subtotals.

    Rows are aggregated into HyperLogLog sketches once, and subtotals are computed by merging those sketches.
    """

    def build_sketch(column: Column) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _HLL_PRECISION
        )

    def estimate_distinct_count(sketch_column: str) -> Column:
        # Force a merge with a self-union: an unmerged sketch's estimate depends on insertion order.
        merged = hll_union_agg(sketch_column)
        return hll_sketch_estimate(hll_union(merged, merged))

    return (
        with_non_null_column(limit_sketch_tasks(videos), "day", trending_day())
        .groupBy("country", trunc("day", "month").alias("month"))
        .agg(
            count("*").alias("rows"),
            build_sketch(valid_id()).alias("videos"),
            build_sketch(col("channel_title")).alias("channels"),
        )
        .withColumn("month", month_label(col("month")))
        .cube("country", "month")
        .agg(
            F.sum("rows").alias("row_count"),
            estimate_distinct_count("videos").alias("approx_videos"),
            estimate_distinct_count("channels").alias("approx_channels"),
        )
    )


def frequent_channels(videos: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the channels that account for at least ``min_share`` of the rows with a non-null channel.

    A frequent-items sketch (Karp, Shenker and Papadimitriou, 2003) yields at most ``2 / min_share``
    candidates with no false negatives. Only these are counted individually, so the long tail is never shuffled.
    """
    titles = videos.select("channel_title").dropna()
    candidates = (
        limit_sketch_tasks(titles)
        .freqItems(["channel_title"], min_share / 2)
        .first()[0]
    )
    title = col("channel_title")
    counts = titles.groupBy(
        when(title.isin(candidates), title).alias("channel_title")
    ).agg(count("*").alias("approx_rows"))
    return (
        counts.agg(
            collect_list(struct("*")).alias("counts"),
            F.sum("approx_rows").alias("total_rows"),
        )
        .select(inline("counts"), "total_rows")
        .filter(
            title.isNotNull() & (col("approx_rows") / col("total_rows") >= min_share)
        )
    )
