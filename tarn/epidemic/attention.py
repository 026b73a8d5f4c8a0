"""Correlate trending video categories with epidemic case counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, covar_pop, var_pop, when

from tarn.functions.dates import iso_day
from tarn.functions.numbers import correlation, varies
from tarn.operators.joins import broadcast_if_small
from tarn.operators.ranking import get_current_rows
from tarn.scratch import checkpoint
from tarn.videos.columns import trending_day, with_category_name


def category_case_correlation(
    videos: DataFrame, categories: DataFrame, world_days: DataFrame
) -> DataFrame:
    """Return the mean daily share of trending rows and its correlation with new cases, per country and category.

    For each country, only days with both trending rows and a case count are used. A category's share is zero on
    days it is absent. The moments account for those days analytically, avoiding a day-by-category cross join.
    """
    reports = get_current_rows(
        world_days.withColumn("day", iso_day(col("report_date"))), ["day"]
    )
    # Safe to broadcast: only one row per day.
    daily_cases = broadcast(reports.select("day", "new_cases").dropna())
    category_id_counts = videos.groupBy(
        "country", "trending_date", "category_id"
    ).count()
    category_counts = checkpoint(
        with_category_name(category_id_counts, categories)
        .withColumn("day", trending_day())
        .join(daily_cases, "day")
        .groupBy("country", "day", "new_cases", "category_name")
        .agg(F.sum("count").alias("rows"))
    )
    daily_totals = broadcast_if_small(
        category_counts.groupBy("country", "day", "new_cases").agg(
            F.sum("rows").alias("day_rows")
        )
    )
    country_stats = daily_totals.groupBy("country").agg(
        count("*").alias("day_count"),
        avg("new_cases").alias("mean_cases"),
        when(varies("new_cases"), var_pop("new_cases")).alias("cases_variance"),
    )
    category_stats = (
        category_counts.join(daily_totals, ["country", "day", "new_cases"])
        .withColumn("share", col("rows") / col("day_rows"))
        .groupBy("country", "category_name")
        .agg(
            count("*").alias("days"),
            avg("share").alias("share"),
            avg("new_cases").alias("cases"),
            var_pop("share").alias("variance"),
            covar_pop("share", "new_cases").alias("covariance"),
            varies("share").alias("varies"),
        )
    )

    # Combine days with and without the category using the laws of total variance and covariance.
    presence_rate = col("days") / col("day_count")
    share = col("share")
    variance = presence_rate * (col("variance") + (1 - presence_rate) * share * share)
    covariance = presence_rate * (
        col("covariance") + share * (col("cases") - col("mean_cases"))
    )
    coefficient = correlation(covariance, variance, col("cases_variance"))
    return category_stats.join(country_stats, "country").select(
        "country",
        "category_name",
        "day_count",
        (presence_rate * share).alias("mean_share"),
        when(col("varies") | (presence_rate < 1), coefficient).alias("correlation"),
    )
