"""Tests for the data that jobs persist to the lake in addition to the results they return."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json

from tarn.ingest import compaction
from tarn.plans import epidemic, equivalent_sql, merges, quality, videos
from tarn.quality.videos import CLEAN_VIDEOS, QUARANTINED_VIDEOS
from tarn.sources.dataset import COUNTY_DAYS, PROVINCE_DAYS, VIDEOS
from tarn.videos import dashboard
from tarn.videos.recovery import RESTORED_VIDEOS, UNRECOVERED_VIDEOS
from tarn.videos.tables import MERGED_VIDEOS, read_country_tables, read_country
from tests.datasets import timestamp_at_hour, write_dataset
from tests.storage import list_active_folders, superseded
from tests.support import assert_matches_sql, assert_same_rows, physical_plan


def test_initial_load_keeps_all_rows_and_country_reads_prune_partitions(
    spark, awkward_dir, lake
):
    videos.first_load_by_country(spark, awkward_dir, lake)
    source_df = VIDEOS.read(spark, awkward_dir)
    germany_df = lake.read("youtube_devideos")
    assert_same_rows(germany_df, source_df.filter("country = 'DE'"))
    assert (
        "= youtube_devideos)]" in physical_plan(germany_df).split("PartitionFilters")[1]
    )
    assert_same_rows(
        dashboard.top_channels(read_country_tables(lake)),
        dashboard.top_channels(source_df),
    )


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward_dir, lake):
    quality.validate_video_rows(spark, awkward_dir, lake)
    combined_df = lake.read(CLEAN_VIDEOS).union(
        lake.read(QUARANTINED_VIDEOS).drop("reasons")
    )
    assert_same_rows(combined_df, VIDEOS.read(spark, awkward_dir))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merges.upsert_videos, VIDEOS),
        (merges.upsert_provinces, PROVINCE_DAYS),
        (merges.insert_only_counties, COUNTY_DAYS),
    ],
)
def test_merge_stores_all_columns_of_retained_rows(
    spark, awkward_dir, lake, job, table
):
    merged_df = job(spark, awkward_dir, lake)
    assert "Exchange" not in physical_plan(merged_df)
    expected_df = table.read(spark, awkward_dir).join(merged_df, "row_ord", "left_semi")
    assert_same_rows(
        *(
            df.select(to_json(struct("*")))
            for df in (lake.read(table.name), expected_df)
        )
    )


def test_enrichment_preserves_source_columns(spark, awkward_dir, lake):
    derived_df = videos.enrich_videos(spark, awkward_dir, lake)
    source_df = VIDEOS.read(spark, awkward_dir)
    for df in (derived_df, source_df):
        assert_same_rows(lake.read("enriched_videos").select(df.columns), df)


def test_overview_counts_countries_with_codes_invalid_in_table_names(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, {VIDEOS: [{"country": code} for code in ("US", "us", "U S", "en-GB")]}
    )
    row_counts = dict(
        quality.lake_overview(spark, data_dir).filter("row_count > 0").collect()
    )
    assert row_counts == {
        "youtube_usvideos": 2,
        "youtube_u svideos": 1,
        "youtube_en-gbvideos": 1,
    }


def test_recovery_drill_restarts_as_new_run_and_archives_interrupted_run_files(
    spark, awkward_dir, lake
):
    merges.resume_stopped_load(spark, awkward_dir, lake)
    assert list_active_folders(lake) == ["recovery_drill"]
    assert superseded(lake) == ["1staged_recovery_drill", "1retired_recovery_drill"]


def test_compaction_removes_rows_and_preserves_snapshots_at_or_after_horizon(
    spark, awkward_dir, lake
):
    source_df = VIDEOS.read(spark, awkward_dir)
    horizon = timestamp_at_hour(12)
    for predicate in ("row_ord % 2 = 0", "row_ord % 2 != 0"):
        compaction.append_loads(lake, "loads", source_df.filter(predicate))
    as_of_times = (horizon, timestamp_at_hour(24), timestamp_at_hour(9999))
    snapshots = [
        compaction.read_as_of(lake, "loads", VIDEOS.key, as_of).toArrow()
        for as_of in as_of_times
    ]

    compacted = compaction.compact(lake, "loads", VIDEOS.key, horizon).toArrow()
    for as_of, snapshot in zip(as_of_times, snapshots):
        assert_same_rows(
            compaction.read_as_of(lake, "loads", VIDEOS.key, as_of), snapshot
        )
    assert len(compacted) < source_df.count()
    assert_same_rows(compaction.compact(lake, "loads", VIDEOS.key, horizon), compacted)
    assert (list_active_folders(lake), superseded(lake)) == (["loads"], [])


def test_recovered_ids_are_merged_and_unrecovered_rows_are_quarantined(
    spark, lake, tmp_path
):
    cases = [
        ("known_id-01", None, 0, None),
        ("#NAME?", "https://img.example/vi/known_id-01/default.jpg", 1, "updated"),
        ("", "new_video_1/", 1, "inserted"),
        (None, "/new_video_1/a\n", 0, "superseded"),
        ("#NAME?", "x/too_long_for_an_id/a.jpg", 0, "unrecovered"),
        (None, "new_video_1", 0, "unrecovered"),
        ("#name?", "x/new_video_1/a.jpg", 2, None),
    ]
    rows = [
        dict(video_id=video_id, thumbnail_link=link, loaded_at=timestamp_at_hour(hour))
        for video_id, link, hour, _ in cases
    ]
    data_dir = write_dataset(tmp_path, {VIDEOS: rows})
    report_df = merges.recover_video_ids(spark, data_dir, lake)
    assert_same_rows(
        report_df.select("row_ord", "outcome"),
        [(n, case[3]) for n, case in enumerate(cases) if case[3]],
    )
    assert_matches_sql(report_df, equivalent_sql()["recover_video_ids"], data_dir)
    merged_ids = dict(
        lake.read(RESTORED_VIDEOS).select("row_ord", "video_id").collect()
    )
    assert merged_ids == {1: "known_id-01", 2: "new_video_1", 6: "#name?"}
    assert_same_rows(
        lake.read(UNRECOVERED_VIDEOS),
        VIDEOS.read(spark, data_dir).filter("row_ord IN (4, 5)"),
    )


def test_upsert_is_idempotent(spark, awkward_dir, lake):
    expected = (
        merges.upsert_videos(spark, awkward_dir, lake)
        .replace("inserted", "updated", "outcome")
        .toArrow()
    )
    snapshot = lake.read(VIDEOS.name).toArrow()
    assert_same_rows(merges.upsert_videos(spark, awkward_dir, lake), expected)
    assert_same_rows(lake.read(VIDEOS.name), snapshot)


def test_dashboard_refresh_overwrites_all_previous_results(
    spark, awkward_dir, empty_dir, lake
):
    for data_dir in (empty_dir, awkward_dir):
        videos.video_dashboard_refresh(spark, data_dir, lake)
        panels_df = epidemic.covid_dashboard_refresh(spark, data_dir, lake)

    row_counts = dict(lake.overview().collect())
    assert list(row_counts) == list_active_folders(lake)
    assert len(row_counts) == 15
    assert all(row_counts.values())
    assert lake.read("video_summary").filter("country = 'JP'").first().total_videos == (
        read_country(lake, MERGED_VIDEOS, "JP").count()
    )
    assert (
        lake.read("engagement_distribution").agg(F.sum("outlier_count")).first()[0]
        == row_counts["engagement_outliers"]
    )
    assert (
        lake.read("global_totals").first().total_cases
        == panels_df.filter("panel = 'totals'").first().cases
    )
