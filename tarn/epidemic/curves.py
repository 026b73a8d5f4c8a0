"""Clustering and wave detection for regional epidemic curves."""

from collections.abc import Callable
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    element_at,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tarn.concurrency import map_concurrently
from tarn.epidemic.series import REGION, valid_new_cases
from tarn.functions.numbers import median_of, sum_or_zero
from tarn.operators.series import daily_window
from tarn.scratch import checkpoint

# K-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 200


def cluster_curves(
    region_days: DataFrame,
    first_day: date,
    num_weeks: int,
    k: int = 4,
    min_days: int = 60,
) -> DataFrame:
    """Group regions into at most ``k`` clusters by their weekly case distribution starting at ``first_day``.

    Curves are normalised by total cases, so clustering is scale-invariant. Regions need ``min_days``
    observations and at least one case. ``distance`` is the Euclidean distance to the cluster centroid.
    """
    week = floor(datediff("report_day", lit(first_day)) / 7)
    weekly_cases = array(
        *(
            sum_or_zero(when(col("week") == n, col("new_cases")))
            for n in range(num_weeks)
        )
    )
    curves = checkpoint(
        valid_new_cases(region_days)
        .withColumn("week", week)
        .filter(col("week").between(0, num_weeks - 1))
        .groupBy(*REGION)
        .agg(
            count("*").alias("days"),
            F.sum("new_cases").alias("total_cases"),
            weekly_cases.alias("weekly"),
        )
        .filter((col("days") >= min_days) & (col("total_cases") > 0))
        .select(
            *REGION,
            "total_cases",
            array_position("weekly", array_max("weekly"))
            .cast("int")
            .alias("peak_week"),
            transform("weekly", lambda cases: cases / col("total_cases")).alias(
                "curve"
            ),
        )
    )
    clustered = _k_means(curves, k)

    mean_curve = array(*(avg(col("curve")[n]) for n in range(num_weeks)))
    centroids = broadcast(
        clustered.groupBy("cluster_no").agg(mean_curve.alias("mean"))
    )  # at most k rows
    squared_diffs = zip_with("curve", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster_no").select(
        *REGION, "total_cases", "peak_week", "cluster_no", distance.alias("distance")
    )


def detect_waves(
    region_days: DataFrame, factor: float = 2.0, min_rise: float = 10.0
) -> DataFrame:
    """Segment each region's new-case series into waves, each spanning a peak and the troughs on either side.

    The series is smoothed with a centred seven-day median to remove backlog spikes, then a rolling mean to remove
    weekly seasonality. A trough or peak is confirmed once the level moves away from it by both ``factor`` and
    ``min_rise`` cases a day, so a flat series has no waves. A wave is ``ongoing`` if the series ends
    before its peak is confirmed. ``peak_level`` is smoothed; ``wave_cases`` sums the reported cases.
    """
    centred_window = daily_window(REGION).rangeBetween(-3, 3)
    point = struct(
        col("report_day").alias("day"),
        avg("median").over(centred_window).alias("level"),
        "new_cases",
    )
    series = (
        valid_new_cases(region_days)
        .withColumn("nearby", collect_list("new_cases").over(centred_window))
        .withColumn("median", median_of(col("nearby")))
        .withColumn("point", point)
        .groupBy(*REGION)
        .agg(sort_array(collect_list("point")).alias("points"))
    )

    def meets_threshold(high: Column, low: Column) -> Column:
        return high["level"] >= greatest(low["level"] * factor, low["level"] + min_rise)

    # Each wave is bounded by the lowest points on either side of its peak.
    def find_trough_day(start: Column, end: Column) -> Column:
        points_in_range = F.filter("points", lambda p: p["day"].between(start, end))
        return array_min(
            transform(
                points_in_range, lambda p: struct(p["level"], p["day"].alias("day"))
            )
        )["day"]

    first_day = element_at("points", 1)["day"]
    last_day = element_at("points", -1)["day"]
    previous_peak_day, next_peak_day = (
        get("peaks", col("index") + offset)["day"] for offset in (-1, 1)
    )
    trough_before = find_trough_day(
        coalesce(previous_peak_day, first_day), col("peak.day")
    )
    trough_after = find_trough_day(col("peak.day"), coalesce(next_peak_day, last_day))
    wave_points = F.filter(
        "points", lambda p: p["day"].between(col("start_day"), col("end_day"))
    )
    return (
        series.withColumn("peaks", _find_peaks(col("points"), meets_threshold))
        .select("*", posexplode("peaks").alias("index", "peak"))
        .withColumn(
            "start_day",
            date_add(trough_before, previous_peak_day.isNotNull().cast("int")),
        )
        .withColumn(
            "end_day", when(col("peak.ongoing"), last_day).otherwise(trough_after)
        )
        .select(
            *REGION,
            (col("index") + 1).alias("wave_no"),
            "start_day",
            col("peak.day").alias("peak_day"),
            "end_day",
            col("peak.level").alias("peak_level"),
            aggregate(
                wave_points, lit(0).cast("long"), lambda acc, p: acc + p["new_cases"]
            ).alias("wave_cases"),
            "peak.ongoing",
        )
    )


def _find_peaks(
    points: Column, meets_threshold: Callable[[Column, Column], Column]
) -> Column:
    """Return the peaks that satisfy ``meets_threshold``, tracking the extrema since the last trend reversal."""

    def make_peak(point: Column, ongoing: bool) -> Column:
        return struct(
            point["day"].alias("day"),
            point["level"].alias("level"),
            lit(ongoing).alias("ongoing"),
        )

    def make_state(
        direction: Column, low: Column, high: Column, peaks: Column
    ) -> Column:
        return struct(
            direction.alias("heading"),
            low.alias("low"),
            high.alias("high"),
            peaks.alias("peaks"),
        )

    def update_state(state: Column, point: Column) -> Column:
        direction, low, high, peaks = (
            state[name] for name in ("heading", "low", "high", "peaks")
        )
        new_low = when(point["level"] < low["level"], point).otherwise(low)
        new_high = when(point["level"] > high["level"], point).otherwise(high)
        return (
            when(
                (direction != "up") & meets_threshold(point, low),
                make_state(lit("up"), point, point, peaks),
            )
            .when(
                (direction != "down") & meets_threshold(high, point),
                make_state(
                    lit("down"),
                    point,
                    point,
                    array_append(peaks, make_peak(high, False)),
                ),
            )
            .otherwise(make_state(direction, new_low, new_high, peaks))
        )

    def finish(state: Column) -> Column:
        with_ongoing_peak = array_append(state["peaks"], make_peak(state["high"], True))
        return when(state["heading"] == "up", with_ongoing_peak).otherwise(
            state["peaks"]
        )

    start = element_at(points, 1)
    empty_peaks = array().cast("array<struct<day date, level double, ongoing boolean>>")
    return aggregate(
        points,
        make_state(lit("unknown"), start, start, empty_peaks),
        update_state,
        finish,
    )


def _k_means(curves: DataFrame, k: int) -> DataFrame:
    if curves.isEmpty():
        return curves.withColumn("cluster_no", lit(0))
    vectors = curves.withColumn("features", array_to_vector("curve"))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct curves than clusters.
        return KMeans(
            k=k,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            solver="row",
            predictionCol="cluster_no",
        ).fit(vectors)

    models = map_concurrently(curves.sparkSession, fit, _SEEDS)
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
