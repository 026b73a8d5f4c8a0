"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from tarn.operators import groups
from tarn.plans.catalog import JOBS
from tarn.scratch import checkpoint
from tarn.sources import csv_files
from tarn.sources.lake import Lake
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda job: physical_plan(JOBS[job](spark, sample_dir))


@pytest.fixture
def merge_plans(monkeypatch):
    """Capture the physical plan of each DataFrame merged into a lake during the test."""
    plans, stage_merge = [], Lake.stage_merge

    def stage_merge_spy(lake, name, df, *args, **kwargs):
        plans.append(physical_plan(df))
        return stage_merge(lake, name, df, *args, **kwargs)

    monkeypatch.setattr(Lake, "stage_merge", stage_merge_spy)
    return plans


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def shuffle_keys(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]


def scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("top_channels", "country video_id channel_title views"),
        ("monthly_trend", "country video_id publish_time"),
        (
            "video_summary",
            "country category_id category_name views likes comment_count",
        ),
        (
            "county_new_cases",
            "row_ord loaded_at county state_name report_date confirmed",
        ),
        (
            "reconcile_provinces",
            "row_ord loaded_at report_date country_region province_state confirmed",
        ),
        ("upsert_videos", "row_ord country video_id trending_date title views outcome"),
        ("lake_overview", "country"),
    ],
)
def test_unused_columns_are_pruned(plan_of, job, columns):
    assert scanned_columns(plan_of(job)) == set(columns.split())


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("outcome_rates", "GreaterThan(total_cases,1000)"),
        ("top_countries", "Not(EqualTo(country_region,World))"),
        ("read_video_records", "EqualTo(folder,youtube)"),
        ("preview_tables", "LessThanOrEqual(row_ord,"),
    ],
)
def test_filters_are_pushed_down(plan_of, job, pushed):
    assert pushed in plan_of(job)


@pytest.mark.parametrize("job", ["top_countries", "outcome_rates"])
def test_top_rows_need_no_sort_or_shuffle(plan_of, job):
    plan_ops = operators(plan_of(job))
    assert "TakeOrderedAndProject" in plan_ops
    assert not {"Sort", "Exchange", "Window"} & set(plan_ops)


@pytest.mark.parametrize(
    "job",
    ["top_videos_by_views", "county_new_cases", "time_to_trend", "case_death_lag"],
)
def test_hot_keys_are_reduced_before_first_shuffle(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(groups, "SAMPLED_SHARE", 1.0)
    plan_ops = operators(physical_plan(JOBS[job](spark, awkward_dir)))
    assert plan_ops.index("WindowGroupLimit") < plan_ops.index("Exchange")


@pytest.mark.parametrize(
    "job",
    ["county_new_cases", "trending_runs", "case_death_lag", "detect_epidemic_waves"],
)
def test_deduplication_and_time_series_steps_share_one_shuffle_and_sort(plan_of, job):
    plan_ops = operators(plan_of(job))
    assert plan_ops.count("Exchange") == plan_ops.count("Sort") == 1


def test_county_merge_shuffles_unaggregated_rows_once_by_county(
    spark, sample_dir, merge_plans
):
    JOBS["insert_only_counties"](spark, sample_dir)
    (plan,) = merge_plans
    assert shuffle_keys(plan) == [{"state_name", "county"}]
    plan_ops = [
        name for name in operators(plan) if re.search("Union|Sort|Exchange", name)
    ]
    assert plan_ops == [
        "Union",
        "Sort",
        "Exchange",
        "Sort",
        "SortAggregate",
        "SortAggregate",
    ]


def test_county_merge_preaggregates_hot_keys_by_day_before_repartitioning(
    spark, awkward_dir, monkeypatch, merge_plans
):
    monkeypatch.setattr(groups, "SAMPLED_SHARE", 1.0)
    JOBS["insert_only_counties"](spark, awkward_dir)
    (plan,) = merge_plans
    assert ["report_date" in keys for keys in shuffle_keys(plan)] == [True, False]
    assert operators(plan).index("SortAggregate") < operators(plan).index("Exchange")


def test_reconciliation_uses_one_shuffle_and_sort_and_no_hash_table(plan_of):
    plan = plan_of("reconcile_provinces")
    assert shuffle_keys(plan) == [{"report_date", "country_region"}]
    assert operators(plan).count("Exchange") == operators(plan).count("Sort") == 1
    assert not re.search("HashAggregate|Broadcast", plan)


def test_reconciliation_preaggregates_hot_keys_before_repartitioning(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(groups, "SAMPLED_SHARE", 1.0)
    plan = physical_plan(JOBS["reconcile_provinces"](spark, awkward_dir))
    assert ["province_state" in keys for keys in shuffle_keys(plan)] == [
        True,
        False,
        False,
    ]
    assert operators(plan).index("WindowGroupLimit") < operators(plan).index("Exchange")


@pytest.mark.parametrize(
    "job", ["validate_landing_files", "read_video_records", "widened_table_schemas"]
)
def test_files_are_parsed_once_in_arrow_batches(plan_of, monkeypatch, job):
    plan_ops = []

    def checkpoint_spy(df):
        plan_ops.extend(operators(physical_plan(df)))
        return checkpoint(df)

    monkeypatch.setattr(csv_files, "checkpoint", checkpoint_spy)
    plan_ops.extend(operators(plan_of(job)))
    assert [name for name in plan_ops if re.search("Python|Pandas|Arrow", name)] == [
        "ArrowEvalPython"
    ]
