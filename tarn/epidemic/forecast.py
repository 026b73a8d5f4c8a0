"""Forecast each region's new cases one week ahead."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expm1,
    floor,
    greatest,
    last,
    lead,
    lit,
    log1p,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    when,
)

from tarn.epidemic.series import REGION, valid_new_cases
from tarn.functions.numbers import clamp, or_zero
from tarn.operators.regression import fit_linear
from tarn.scratch import checkpoint

HISTORY_WEEKS = 4
MIN_OBSERVATIONS = 14

_WEEK = 7
# Clip log changes to this range so that reporting backlogs and outages do not skew the fit or the forecast.
_PLAUSIBLE_LOG_CHANGE = (-1.5, 1.5)


def forecast_cases(region_days: DataFrame, first_day: date) -> DataFrame:
    """Forecast seven days starting at ``first_day`` for each region with enough recent observations.

    A single linear model is trained on all earlier weeks of all regions. It predicts a day's log cases, relative
    to the previous week's level (mean log cases), from the weekday and recent week-over-week changes in that
    level. ``actual_cases`` and ``baseline_cases``, a simple average, are returned for comparison.
    """
    day_offset = datediff("report_day", lit(first_day))
    weekly_stats = (
        valid_new_cases(region_days)
        .withColumns(
            {"week": floor(day_offset / _WEEK), "weekday": pmod(day_offset, lit(_WEEK))}
        )
        .filter(col("week") <= 0)
        .groupBy(*REGION, "week")
        .agg(
            count("*").alias("observations"),
            F.sum(col("new_cases").cast("double")).alias("cases"),
            avg(log1p("new_cases")).alias("level"),
            map_from_entries(collect_list(struct("weekday", "new_cases"))).alias(
                "by_weekday"
            ),
        )
    )
    daily_features = checkpoint(_with_history(weekly_stats)).withColumn(
        "weekday", explode(lit(list(range(_WEEK))))
    )
    actual = try_element_at("by_weekday", col("weekday"))

    weeks_ahead = (
        col("weekday") + 4
    ) / _WEEK  # measured from the middle of the previous week
    trends = [
        or_zero(clamp(col(f"change_{lag}"), *_PLAUSIBLE_LOG_CHANGE))
        for lag in range(1, HISTORY_WEEKS)
    ]
    weekday_dummies = [
        (col("weekday") == weekday).cast("double") for weekday in range(1, _WEEK)
    ]
    predicted_change = fit_linear(
        daily_features.filter((col("week") < 0) & actual.isNotNull()),
        [*(trend * weeks_ahead for trend in trends), *weekday_dummies],
        clamp(log1p(actual) - col("last_level"), *_PLAUSIBLE_LOG_CHANGE),
    )
    forecast = expm1(
        col("last_level") + clamp(predicted_change, *_PLAUSIBLE_LOG_CHANGE)
    )
    return daily_features.filter(col("week") == 0).select(
        *REGION,
        date_add(lit(first_day), "weekday").alias("forecast_day"),
        actual.alias("actual_cases"),
        "baseline_cases",
        greatest(forecast, lit(0.0)).alias("forecast_cases"),
    )


def _with_history(weekly_stats: DataFrame) -> DataFrame:
    """Add lag features from prior weeks and keep weeks with enough history. Week 0 is added if it has no reports."""
    region_window = Window.partitionBy(*REGION).orderBy("week")
    history_window = region_window.rangeBetween(-HISTORY_WEEKS, -1)

    def lagged_level(lag: int) -> Column:
        return F.max("level").over(region_window.rangeBetween(-lag, -lag))

    needs_forecast_week = lead("week").over(region_window).isNull() & (col("week") < 0)
    padded_weeks = (
        weekly_stats.withColumn("adds_week", needs_forecast_week)
        .withColumn("is_added", explode(array_distinct(array(lit(False), "adds_week"))))
        .withColumn("week", when(col("is_added"), 0).otherwise(col("week")))
        .withColumn("by_weekday", when(~col("is_added"), col("by_weekday")))
    )
    return padded_weeks.select(
        *REGION,
        "week",
        "by_weekday",
        F.sum("observations").over(history_window).alias("known"),
        (
            F.sum("cases").over(history_window)
            / F.sum("observations").over(history_window)
        ).alias("baseline_cases"),
        last("level").over(history_window).alias("last_level"),
        *(
            (lagged_level(lag) - lagged_level(lag + 1)).alias(f"change_{lag}")
            for lag in range(1, HISTORY_WEEKS)
        ),
    ).filter(col("known") >= MIN_OBSERVATIONS)
