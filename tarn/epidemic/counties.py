"""Derive daily new cases and state totals from cumulative county counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lag,
    lead,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from tarn.epidemic.series import COUNTY, daily_series
from tarn.functions.numbers import or_zero
from tarn.operators.series import daily_window
from tarn.scratch import checkpoint


def new_cases(county_days: DataFrame) -> DataFrame:
    """Return each county's day-over-day change in confirmed cases and its seven-day rolling average.

    The change is null after a gap, where it would be misleading. Downward corrections stay negative.
    """
    county_window = daily_window(COUNTY)
    is_consecutive_day = lag("day_no").over(county_window) == col("day_no") - 1
    rolling_window = county_window.rangeBetween(-6, 0)
    return (
        daily_series(county_days, COUNTY)
        .withColumn(
            "new_cases",
            when(
                is_consecutive_day,
                col("confirmed") - lag("confirmed").over(county_window),
            ),
        )
        .select(
            *COUNTY,
            "report_day",
            "confirmed",
            "new_cases",
            avg("new_cases").over(rolling_window).alias("avg_7d"),
            count("new_cases").over(rolling_window).cast("int").alias("days_in_avg"),
        )
    )


def state_totals(county_days: DataFrame) -> DataFrame:
    """Return each state's confirmed cases for every day on which any state reported, forward-filling county gaps.

    To avoid expanding counties to one row per day, each report's delta is summed per state and day. Only these
    aggregates are cumulatively summed and forward-filled over the calendar.
    """
    previous_confirmed = lag("confirmed").over(daily_window(COUNTY))
    state_deltas = checkpoint(
        daily_series(county_days, COUNTY)
        .dropna(subset="confirmed")
        .withColumn("before", previous_confirmed)
        .groupBy("state_name", "report_day", "day_no")
        .agg(
            F.sum(col("confirmed") - or_zero("before")).alias("change"),
            count_if(col("before").isNull()).alias("joined"),
            count("*").alias("reported"),
        )
    )
    # Safe to broadcast: only one row per reported day.
    calendar = broadcast(
        state_deltas.agg(sort_array(collect_set("report_day")).alias("days")).select(
            posexplode("days").alias("index", "report_day"),
            size("days").alias("day_count"),
        )
    )

    state_window = daily_window(["state_name"])
    next_index = coalesce(lead("index").over(state_window), "day_count")
    fill_ranges = state_deltas.join(calendar, "report_day").select(
        "state_name",
        "reported",
        F.sum("change").over(state_window).alias("confirmed"),
        F.sum("joined").over(state_window).alias("counties"),
        sequence("index", next_index - 1).alias("indexes"),
    )
    reporting_counties = when(col("days_carried") == 0, col("reported")).otherwise(0)
    return (
        fill_ranges.select("*", posexplode("indexes").alias("days_carried", "index"))
        .join(calendar, "index")
        .withColumn("carried_counties", col("counties") - reporting_counties)
        .select("state_name", "report_day", "confirmed", "counties", "carried_counties")
    )
