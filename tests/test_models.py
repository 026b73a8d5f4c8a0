"""Tests that the models beat naive baselines on held-out data without label leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest

from tarn.epidemic.curves import cluster_curves, detect_waves
from tarn.epidemic.forecast import forecast_cases
from tarn.epidemic.series import valid_new_cases
from tarn.plans import epidemic, videos
from tarn.sources.dataset import CATEGORIES, REGION_DAYS, VIDEOS
from tarn.videos.columns import standard_categories
from tarn.videos.models import predict_category, predict_next_day_views
from tests.datasets import make_dataframe, timestamp_at_hour, read_rows
from tests.support import assert_same_rows

FIRST_DAY = date(2021, 2, 1)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def observed(spark, large_dir):
    """Return valid new case counts, keyed by region and then by day."""
    series = defaultdict(dict)
    for row in (
        valid_new_cases(REGION_DAYS.read(spark, large_dir)).toArrow().to_pylist()
    ):
        series[row["country_region"]][row["report_day"]] = row["new_cases"]
    return series


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_region_days_df(spark, cases_by_region):
    rows = [
        {
            "country_region": region,
            "report_date": day(offset).isoformat(),
            "new_cases": cases,
        }
        for region, series in cases_by_region.items()
        for offset, cases in enumerate(series)
    ]
    return make_dataframe(spark, REGION_DAYS, rows)


def test_category_prediction_beats_majority_class_baseline(spark, large_dir):
    category_names = {
        row["category_id"]: row["category_name"]
        for row in read_rows(CATEGORIES, large_dir)
    }
    first_seen = {}
    for row in sorted(
        read_rows(VIDEOS, large_dir), key=lambda row: (row["loaded_at"], row["row_ord"])
    ):
        if row["video_id"] not in (None, "#NAME?"):
            first_seen.setdefault(
                row["video_id"],
                (category_names.get(row["category_id"]), row["loaded_at"].date()),
            )
    train_labels = {
        video: name
        for video, (name, loaded) in first_seen.items()
        if name and loaded < videos.TRAIN_BEFORE
    }

    predictions = videos.predict_video_category(spark, large_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(video, first_seen[video][0]) for video in first_seen.keys() - train_labels],
    )
    assert {row.predicted_category for row in predictions} <= set(train_labels.values())
    labeled = [row for row in predictions if row.known_category]
    ((majority_class, _),) = Counter(train_labels.values()).most_common(1)
    baseline_accuracy = fmean(row.known_category == majority_class for row in labeled)
    assert (
        fmean(row.known_category == row.predicted_category for row in labeled)
        >= baseline_accuracy + 0.2
    )


def test_category_prediction_with_one_or_no_training_rows(spark):
    rows = [
        {"video_id": "old", "category_id": 10, "loaded_at": timestamp_at_hour(-1)},
        {"video_id": "new", "category_id": 17, "title": "goal"},
    ]
    for cutoff, expected in (
        (timestamp_at_hour(0), {"new": "Music"}),
        (timestamp_at_hour(-1), {"old": None, "new": None}),
    ):
        result_df = predict_category(
            make_dataframe(spark, VIDEOS, rows), standard_categories(spark), cutoff
        )
        assert dict(result_df.drop("known_category").collect()) == expected


def test_view_prediction_beats_persistence_baseline(spark, large_dir):
    predictions = videos.predict_next_day_views(spark, large_dir).collect()
    error = fmean(
        abs(math.log(row.predicted_views / row.next_views)) for row in predictions
    )
    assert len(predictions) >= 500
    assert error <= 0.75 * fmean(
        abs(math.log(row.views / row.next_views)) for row in predictions
    )


def test_view_prediction_does_not_leak_future_data(spark):
    def predict(last_views, train_before):
        series = {1: 100, 2: 150, 3: 0, 4: 180, 6: 200, 7: last_views}
        rows = [
            {"video_id": "v", "trending_date": f"21.{n:02}.02", "views": views}
            for n, views in series.items()
        ]
        return sorted(
            predict_next_day_views(
                make_dataframe(spark, VIDEOS, rows), train_before
            ).collect()
        )

    assert [row[2:] for row in predict(210, day(0))] == [
        (day(0), 100, 150, 100),
        (day(5), 200, 210, 200),
    ]
    ((*_, normal_prediction),), ((*_, spike_prediction),) = predict(
        210, day(3)
    ), predict(10**9, day(3))
    assert normal_prediction == spike_prediction > 200


def test_forecast_beats_trailing_mean_baseline(spark, large_dir, observed):
    start, expected = epidemic.FORECAST_FROM, []
    for region, series in observed.items():
        recent = [
            cases
            for report_day, cases in series.items()
            if 1 <= (start - report_day).days <= 28
        ]
        week = [start + timedelta(days=offset) for offset in range(7)]
        expected += [
            (region, report_day, series.get(report_day), fmean(recent))
            for report_day in week
            if len(recent) >= 14
        ]

    forecasts = epidemic.forecast_region_cases(spark, large_dir).collect()
    assert_same_rows([row[:4] for row in forecasts], expected)
    assert all(0 <= row.forecast_cases < math.inf for row in forecasts)

    def mean_abs_log_error(prediction_col):
        labeled = [row for row in forecasts if row.actual_cases is not None]
        return fmean(
            abs(math.log((1 + row[prediction_col]) / (1 + row.actual_cases)))
            for row in labeled
        )

    assert mean_abs_log_error("forecast_cases") <= 0.75 * mean_abs_log_error(
        "baseline_cases"
    )


def test_forecast_ignores_held_out_data_and_includes_regions_that_stopped_reporting(
    spark,
):
    def forecast(held_out):
        series = {
            "rising": [*range(28), *held_out],
            "silent": [5] * 14,
            "too short": [5] * 13 + [-1, None],
        }
        return (
            forecast_cases(make_region_days_df(spark, series), day(28))
            .drop("actual_cases")
            .collect()
        )

    forecasts = forecast([])
    assert Counter(row.country_region for row in forecasts) == {
        "rising": 7,
        "silent": 7,
    }
    assert_same_rows(forecasts, forecast([10**6] * 10))


def test_clusters_are_compact_and_converged(spark, large_dir, observed):
    weekly_cases = {}
    for region, series in observed.items():
        observations = [
            (offset // 7, series[day(offset)])
            for offset in range(119)
            if day(offset) in series
        ]
        if len(observations) >= 60 and any(cases for _, cases in observations):
            weekly_cases[region] = np.bincount(*zip(*observations), minlength=17)

    rows = epidemic.cluster_region_curves(spark, large_dir).collect()
    expected = [
        (region, int(sums.sum()), int(sums.argmax()) + 1)
        for region, sums in weekly_cases.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    curves = np.array(
        [weekly_cases[row.country_region] / row.total_cases for row in rows]
    )
    clusters = np.array([row.cluster_no for row in rows])
    distances = np.array(
        [
            np.linalg.norm(curves - curves[clusters == n].mean(axis=0), axis=1)
            for n in range(4)
        ]
    )
    assigned_distances = distances[clusters, np.arange(len(rows))]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=0)) >= 0.98
    assert (assigned_distances**2).sum() <= 0.5 * (
        (curves - curves.mean(axis=0)) ** 2
    ).sum()


def test_curve_clustering_is_scale_invariant(spark):
    series = {
        "small": range(119),
        "large": range(0, 11_900, 100),
        "falling": range(119, 0, -1),
        "none": [0] * 119,
    }
    rows = {
        row.country_region: row
        for row in cluster_curves(
            make_region_days_df(spark, series), FIRST_DAY, 17
        ).collect()
    }
    assert rows.keys() == {"small", "large", "falling"}
    assert (
        rows["small"].cluster_no
        == rows["large"].cluster_no
        != rows["falling"].cluster_no
    )
    assert {row.distance for row in rows.values()} == {0}


def test_detects_synthetic_waves_despite_weekend_dips_backlogs_and_gaps(spark):
    def make_series(*peaks):
        cases = [
            5 + sum(900 * math.exp(-(((n - peak) / 10) ** 2)) for peak in peaks)
            for n in range(120)
        ]
        cases = [
            round(value * (0.6 if n % 7 >= 5 else 1)) for n, value in enumerate(cases)
        ]
        cases[58], cases[20], cases[70:73] = 20_000, -400, [None] * 3
        return cases

    peaks_by_region = {
        "two": (30, 90),
        "one": (45,),
        "flat": (),
        "past its peak": (0,),
        "still rising": (121,),
    }
    reports_df = make_region_days_df(
        spark,
        {region: make_series(*peaks) for region, peaks in peaks_by_region.items()},
    )
    waves = sorted(detect_waves(reports_df).collect())
    for region, peaks in peaks_by_region.items():
        region_waves = [wave for wave in waves if wave.country_region == region]
        assert [
            (wave.peak_day - FIRST_DAY).days for wave in region_waves
        ] == pytest.approx(peaks, abs=3)
        for wave in region_waves:
            assert wave.start_day <= wave.peak_day <= wave.end_day
            assert wave.ongoing == (region == "still rising")
            reported = make_series(*peaks)[
                (wave.start_day - FIRST_DAY).days : (wave.end_day - FIRST_DAY).days + 1
            ]
            assert wave.wave_cases == sum(
                cases for cases in reported if cases is not None and cases >= 0
            )
    first, second = (wave for wave in waves if wave.country_region == "two")
    assert day(50) < first.end_day == second.start_day - timedelta(days=1) < day(70)


@pytest.mark.parametrize(
    "job",
    [
        videos.predict_video_category,
        videos.predict_next_day_views,
        epidemic.forecast_region_cases,
    ],
    ids=lambda job: job.__name__,
)
def test_edge_case_rows_get_valid_predictions(spark, awkward_dir, job):
    cutoff = (
        date(2021, 3, 15) if job is videos.predict_next_day_views else date(2021, 4, 10)
    )
    predictions = [row[-1] for row in job(spark, awkward_dir, cutoff).collect()]
    assert predictions
    assert all(isinstance(value, str) or 0 <= value < math.inf for value in predictions)
