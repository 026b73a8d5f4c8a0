"""Tests that streams match batch results regardless of arrival order, restarts and replays. Files are synthetic."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tarn.ingest.feeds import EPIDEMIC_FEED
from tarn.ingest.keyed_tables import SOURCE
from tarn.plans import equivalent_sql, streams
from tarn.scratch import SHARED_FOLDER_SETTING
from tarn.sources.csv_files import LARGE_FILE_SETTING
from tarn.sources.dataset import (
    COUNTY_DAYS,
    DELIVERIES,
    REGION_DAYS,
    VIDEO_FILE_COLUMNS,
    VIDEOS,
)
from tarn.sources.landing import stream_folder
from tarn.streaming import deliveries, epidemic, runner, videos
from tests import csv_model
from tests.storage import write_delivery, reopen_with_empty_catalog, timestamped_name
from tests.support import assert_matches_sql, assert_same_rows, settings

OLD_TIMESTAMP = 1_000_000_000
TABLE_BY_STREAM = {
    "stream_ingest_covid": COUNTY_DAYS,
    "stream_daily_trend": REGION_DAYS,
    "stream_top_channels": VIDEOS,
    "stream_new_videos": VIDEOS,
    "stream_category_windows": VIDEOS,
    "stream_delivery_monitor": DELIVERIES,
}


def crash_before_checkpoint(monkeypatch):
    """Make the stream fail after fully applying the next batch but before committing it to the checkpoint."""
    original_start = runner.start

    def start(stream_df, lake, name, apply_batch, *args, **kwargs):
        def apply_and_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("stopped for the test")

        return original_start(stream_df, lake, name, apply_and_crash, *args, **kwargs)

    for module in (deliveries, epidemic, runner, videos):
        monkeypatch.setattr(module, "start", start)


@pytest.mark.parametrize("job", TABLE_BY_STREAM)
def test_out_of_order_batches_with_replay_and_restarts(
    spark, awkward_dir, lake, tmp_path, monkeypatch, job
):
    table = TABLE_BY_STREAM[job]
    run_job = getattr(streams, job)
    data_dir = str(
        shutil.copytree(
            awkward_dir,
            tmp_path / "data",
            ignore=shutil.ignore_patterns(f"{table.name}.*"),
        )
    )
    source_dir = Path(table.path(data_dir))
    source_dir.mkdir()
    rows = pq.read_table(table.path(awkward_dir))
    rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
    midpoint = len(rows) // 2

    pq.write_table(rows[:midpoint], source_dir / "first.parquet")
    assert_matches_sql(run_job(spark, data_dir, lake), equivalent_sql()[job], data_dir)

    pq.write_table(rows[midpoint:-1], source_dir / "second.parquet")
    os.utime(source_dir / "second.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        crash_before_checkpoint(patch)
        run_job(spark, data_dir, lake)

    pq.write_table(rows[-1:], source_dir / "one more row.parquet")
    assert_matches_sql(
        run_job(spark, data_dir, reopen_with_empty_catalog(lake, tmp_path)),
        equivalent_sql()[job],
        data_dir,
    )


def test_epidemic_stream_matches_batch_load_when_schema_drift_arrives_first(
    spark, sample_dir, lake, tmp_path
):
    files = pq.read_table(DELIVERIES.path(sample_dir))
    validated = csv_model.validate_deliveries(files.to_pylist())
    drifted_ids = {
        d.file_id
        for d in validated
        if d.folder == "corona" and d.status == "ok" and not d.fits
    }
    assert drifted_ids
    source_dir = Path(DELIVERIES.path(tmp_path / "data"))
    source_dir.mkdir(parents=True)
    rng = random.Random(1)
    file_batches = [
        0 if file_id in drifted_ids else rng.choice([1, 2])
        for file_id in files["file_id"].to_pylist()
    ]

    for batch in range(3):
        pq.write_table(
            files.filter([file_batch == batch for file_batch in file_batches]),
            source_dir / f"{batch}.parquet",
        )
        lake = lake.reopened() if batch == 2 else lake
        stored_df = streams.stream_ingest_covid_files(
            spark, str(tmp_path / "data"), lake
        )
    assert_same_rows(stored_df, csv_model.expected_epidemic_records(validated))
    expected_skipped = [
        (d.file_id,)
        for d in validated
        if d.folder == "corona" and d.status != "ignored" and not d.fits
    ]
    assert_same_rows(
        lake.read(deliveries.skipped_files_table(EPIDEMIC_FEED)).select("file_id"),
        expected_skipped,
    )


def test_ingests_video_files_from_landing_folder(spark, lake, tmp_path, monkeypatch):
    folder = tmp_path / "youtube"
    folder.mkdir()
    header = ",".join(VIDEO_FILE_COLUMNS).encode() + b"\n"

    def ingest_available_files():
        with settings(spark, {LARGE_FILE_SETTING: "400"}):
            deliveries.ingest_files(
                stream_folder(spark, str(folder), "youtube"), lake
            ).awaitTermination()

    write_delivery(
        folder, timestamped_name("USvideos.csv", 1, 1), b"video_id,views\na,1\n"
    )
    write_delivery(
        folder,
        timestamped_name("USvideos.csv", 5, 2),
        header + b"a,,new,,,,,1.0\nb,,new,,,,,2\na,,repeat\n",
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        crash_before_checkpoint(patch)
        ingest_available_files()
    ingest_available_files()

    write_delivery(
        folder,
        timestamped_name("USvideos.csv", 5, 2),
        header + b"z,,a finished file is not read again\n",
    )
    write_delivery(
        folder,
        timestamped_name("USvideos.csv", 3, 3),
        header + b'a,,"seen\nlate"\n' * 40 + b"c,,late,,,,,3\n",
        day=-30,
    )
    ingest_available_files()
    assert_same_rows(
        lake.read("youtube_usvideos").select(
            "video_id", "title", "views", f"{SOURCE}.file_id", f"{SOURCE}.record_no"
        ),
        [("a", "new", None, 2, 1), ("b", "new", 2, 2, 2), ("c", "late", 3, 3, 41)],
    )
    skipped_df = lake.read(
        deliveries.skipped_files_table(deliveries.DECLARED_VIDEO_FEED)
    )
    assert skipped_df.select("file_id", "reason").collect() == [(1, "other_columns")]


def test_both_landing_folders_are_watched(lake, tmp_path):
    for folder in ("corona", "youtube"):
        (tmp_path / folder).mkdir()
    write_delivery(
        tmp_path / "youtube",
        "USvideos.csv",
        ",".join(VIDEO_FILE_COLUMNS).encode() + b"\na\n",
    )
    write_delivery(
        tmp_path / "corona",
        timestamped_name("day_wise.csv", 1, 1),
        b"Date,Confirmed\nd1,1\nd2,2\n",
    )
    deliveries.watch_landing(str(tmp_path), lake)
    assert dict(lake.overview().collect()) == {"day_wise": 2, "youtube_usvideos": 1}

    write_delivery(
        tmp_path / "corona",
        timestamped_name("day_wise.csv", 2, 2),
        b"Confirmed,Date\n2.5,d2\n",
    )
    deliveries.watch_landing(str(tmp_path), lake)
    assert_same_rows(
        lake.read("day_wise").select("Date", "Confirmed"), [("d1", 1.0), ("d2", 2.5)]
    )

    lake.drop("day_wise")
    write_delivery(
        tmp_path / "corona",
        timestamped_name("day_wise.csv", 3, 3),
        b"Date,Confirmed\nd3,3\n",
    )
    deliveries.watch_landing(str(tmp_path), lake)
    assert_same_rows(
        lake.read("day_wise").select("Date", "Confirmed"),
        [("d1", 1.0), ("d2", 2.5), ("d3", 3.0)],
    )


def test_streaming_aggregation_starts_after_session_builder_changes_shared_folder(
    spark, awkward_dir, tmp_path
):
    original_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    SparkSession.builder.config(SHARED_FOLDER_SETTING, str(tmp_path)).getOrCreate()
    try:
        windows_df = streams.stream_category_windows(spark, awkward_dir)
        assert_matches_sql(
            windows_df, equivalent_sql()["stream_category_windows"], awkward_dir
        )
    finally:
        SparkSession.builder.config(
            SHARED_FOLDER_SETTING, original_folder
        ).getOrCreate()
