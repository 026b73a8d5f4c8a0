"""Tests for landing folder ingestion. All files are synthetic, and some are deliberately corrupted."""

import gzip
import os
from contextlib import nullcontext
from datetime import timedelta

import pytest

from tarn.epidemic.tables import read_loaded_records
from tarn.ingest import hourly, loader
from tarn.ingest.feeds import EPIDEMIC_FEED, VIDEO_FEED, Feed
from tarn.ingest.hourly import (
    INGESTION_LOG,
    RunInProgress,
    exclusive_run,
    run_ingestion,
)
from tarn.ingest.keyed_tables import SOURCE, read_feed
from tarn.ingest.loader import ingest_covid, ingest_videos, load_deliveries
from tarn.operators.profile import profile_table
from tarn.scratch import spill
from tarn.sources import csv_files
from tarn.sources.csv_files import LARGE_FILE_SETTING, BadFile
from tarn.sources.landing import read_folder
from tests.storage import (
    write_delivery,
    list_active_folders,
    reopen_with_empty_catalog,
    timestamped_name,
)
from tests.support import (
    NO_COALESCE_OR_BROADCAST_CONF,
    assert_same_rows,
    physical_plan,
    settings,
)


@pytest.fixture
def landing(tmp_path):
    for folder in ("corona", "youtube"):
        (tmp_path / "landing" / folder).mkdir(parents=True)
    return tmp_path / "landing"


def test_ingest_videos_loads_only_valid_top_level_csv_files(spark, landing, lake):
    folder = landing / "youtube"
    write_delivery(
        folder,
        "USvideos.csv",
        b'video_id,title,views\n007,"a\nb",1\n7,caf\xe9,2.0\n007,again,3\n,1,4\nNA,2,x\n',
    )
    write_delivery(folder, "DEvideos.csv", b"")
    write_delivery(folder, "DE videos+1.csv", b"video_id\na\n")
    write_delivery(folder, "US_category_id.json", b"{}")
    write_delivery(folder, "X.CSV", b"video_id\na\n")
    for subfolder in ("old", "year=2020"):
        (folder / subfolder).mkdir()
        write_delivery(folder / subfolder, "FRvideos.csv", b"video_id\na\n")

    report = ingest_videos(spark, str(folder), lake)
    assert_same_rows(
        report.drop("file_id", "arrived_at"),
        [
            ("USvideos.csv", "youtube_usvideos", "latin1", "created", None, 5),
            ("DEvideos.csv", "youtube_devideos", "utf-8", "skipped", "no_header", None),
            (
                "DE videos+1.csv",
                "youtube_de videos+1",
                "utf-8",
                "skipped",
                "bad_name",
                None,
            ),
        ],
    )
    assert lake.tables() == list_active_folders(lake) == ["youtube_usvideos"]
    column_types = {
        "video_id": "string",
        "title": "string",
        "views": "bigint",
        "likes": "bigint",
    }
    assert_same_rows(
        read_feed(lake, VIDEO_FEED, column_types).select(*column_types),
        [("007", "a\nb", 1, None), ("7", "café", 2, None), (None, "1", 4, None)],
    )


def test_latest_delivery_takes_precedence_and_columns_align_by_name(
    spark, landing, lake
):
    folder = landing / "corona"
    write_delivery(
        folder, timestamped_name("day_wise.csv", 1, 9), b'Date,Confirmed\n"cut off'
    )
    write_delivery(
        folder,
        timestamped_name("day_wise.csv", 2, 8),
        b"Date,Confirmed,No. of beds\nd1,1,1\nd2,2,2\nd3,3\n",
    )
    write_delivery(
        folder,
        timestamped_name("Day_Wise.csv", 3, 2),
        b"No. of beds,Date,Confirmed\n5,d1,20\n5,d1,21\n",
    )
    write_delivery(
        folder,
        timestamped_name("day_wise.csv", 3, 1),
        b"Date,Confirmed,No. of beds\nd1,10,4\nd2,,4\n",
    )
    write_delivery(
        folder,
        timestamped_name("day_wise.csv", 4, 3),
        b"Date,Confirmed,No. of beds,Note\nd1,0,0,x\n",
    )
    expected = [("d1", 20, 5), ("d2", None, 4), ("d3", 3, None)]

    for conf in ({}, {LARGE_FILE_SETTING: "20", **NO_COALESCE_OR_BROADCAST_CONF}):
        with settings(spark, conf):
            report = ingest_covid(spark, str(folder), lake)
        assert {row.file_id: row.reason or row.action for row in report.collect()} == {
            9: "open_quote",
            8: "created",
            2: "updated",
            1: "updated",
            3: "other_columns",
        }
        df = lake.read("day_wise").drop(SOURCE)
        assert df.dtypes == [
            ("Date", "string"),
            ("Confirmed", "bigint"),
            ("No. of beds", "bigint"),
        ]
        assert_same_rows(df, expected)
    assert (
        "day_wise",
        "d1",
        None,
        None,
        None,
        None,
        20.0,
        None,
    ) in read_loaded_records(lake).collect()


def test_types_widen_across_runs_and_late_file_does_not_overwrite_newer_rows(
    spark, landing, lake, tmp_path
):
    write_delivery(
        landing / "corona",
        timestamped_name("day_wise.csv", 5, 1),
        b"Date,a,b,c,d\nd1,1,1,,true\n",
    )
    ingest_covid(spark, str(landing / "corona"), lake)

    reopened = reopen_with_empty_catalog(lake, tmp_path)
    write_delivery(
        landing,
        timestamped_name("day_wise.csv", 4, 2),
        b"Date,a,b,c,d\nd1,9,9,TRUE,9\nd2,1.5,about 2,false,2\n",
    )
    ingest_covid(spark, str(landing), reopened)
    df = reopened.read("day_wise").drop(SOURCE)
    assert [data_type for _, data_type in df.dtypes] == [
        "string",
        "double",
        "string",
        "boolean",
        "string",
    ]
    assert_same_rows(
        df, [("d1", 1.0, "1", None, "true"), ("d2", 1.5, "about 2", False, "2")]
    )


def test_load_is_append_only_unless_column_type_widens(spark, landing, lake):
    def load(*deliveries):
        for file_id, month, records in deliveries:
            write_delivery(
                landing / "youtube",
                timestamped_name("USvideos.csv", 1, file_id, month),
                b"video_id,views\n" + records,
            )
        run_ingestion(spark, str(landing), lake, retries=0)
        return lake.read("youtube_usvideos")

    files_before = set(
        load((1, 1, b"old,1\n"), (2, 3, b"revised,2\nbeside,3\n")).inputFiles()
    )
    df = load((3, 4, b"revised,\nnew,5\n"), (4, 2, b"beside,0\nlate,6\n"))
    assert set() < files_before < set(df.inputFiles())
    assert lake.read_stored("youtube_usvideos").count() == 7
    first_file_ids = {"late": 4, "old": 1, "revised": 2, "beside": 4, "new": 3}
    assert_same_rows(
        df.select("video_id", f"{SOURCE}.first.file_id"), first_file_ids.items()
    )
    views = {"late": 6, "old": 1, "revised": None, "beside": 3, "new": 5}
    assert_same_rows(df.select("video_id", "views"), views.items())

    widened_df = load((5, 5, b"new,5.5\n"))
    assert dict(widened_df.select("video_id", "views").collect()) == views | {
        "new": 5.5
    }
    assert_same_rows(
        widened_df.select("video_id", f"{SOURCE}.first.file_id"), first_file_ids.items()
    )


def test_hidden_files_are_loaded_or_reported(spark, landing, lake):
    for name in ("_extra.csv", ".hidden.csv"):
        write_delivery(landing, name, b"Date,Country/Region\nd1,Oslin\n")
    report = ingest_covid(spark, str(landing), lake)
    assert dict(report.select("file_name", "reason").collect()) == {
        "_extra.csv": None,
        ".hidden.csv": "bad_name",
    }
    assert lake.reopened().read("_extra").drop(SOURCE).collect() == [("d1", "Oslin")]


@pytest.mark.parametrize("large_file_bytes", ["1000", "4"], ids=["whole", "cut"])
def test_parsing_is_independent_of_large_file_threshold(
    spark, landing, large_file_bytes
):
    contents = {
        "cr.csv": b"a,b\n3,4\r",
        "bare.csv": b"a,b\n3,4",
        "text.csv.gz": b"a,b\n3,4\n",
    }
    for name, content in (
        contents | {"packed.csv.gz": gzip.compress(b"a,b\n3,4\n")}
    ).items():
        write_delivery(landing, name, content)
    with settings(spark, {LARGE_FILE_SETTING: large_file_bytes}):
        files = csv_files.CsvFiles(
            read_folder(spark, str(landing), "any"), parse_once=True
        )
        parse_errors = dict(files.summaries().select("file_name", "damage").collect())
        records = dict(
            files.parts()
            .filter("damage IS NULL")
            .selectExpr("file_name", "explode(records)")
            .collect()
        )
    assert parse_errors == dict.fromkeys(contents) | {"packed.csv.gz": "bad_encoding"}
    assert records == {
        "cr.csv": ["3", "4\r"],
        "bare.csv": ["3", "4"],
        "text.csv.gz": ["3", "4"],
    }


def test_load_splits_files_once_and_never_opens_non_csv_files(
    spark, landing, lake, monkeypatch
):
    write_delivery(landing, "day_wise.csv", b"Date\nd1\n")
    write_delivery(landing, "stray.json", b"{}")
    deliveries = read_folder(spark, str(landing), "corona")
    (landing / "stray.json").unlink()
    original_split = csv_files.split_csv
    split_calls = []
    plans = []
    monkeypatch.setattr(
        csv_files,
        "split_csv",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    for module in (csv_files, loader):
        monkeypatch.setattr(
            module,
            "spill",
            lambda df, *args: plans.append(physical_plan(df)) or spill(df, *args),
        )

    load_deliveries(deliveries, lake, EPIDEMIC_FEED)
    assert len(split_calls) == 1
    assert ["ArrowEvalPython" in plan for plan in plans] == [True, False]
    assert lake.read("day_wise").count() == 1


def test_any_distinct_header_names_can_be_stored(spark, landing, lake):
    write_delivery(
        landing / "corona",
        "day_wise.csv",
        b"date,Date,,_source,it's `${x}`,fields,source\n1,d1,2,3,4,5,6\n",
    )
    for _ in range(2):
        ingest_covid(spark, str(landing / "corona"), lake)
        assert lake.read("day_wise").drop(SOURCE).collect() == [
            (1, "d1", 2, 3, 4, 5, 6)
        ]
    assert read_loaded_records(lake).first().report_date == "d1"
    assert ("it's `${x}`", 5, "bigint", 1, 0) in profile_table(
        lake.read("day_wise")
    ).collect()


def test_keyless_feed_preserves_duplicates_and_loads_idempotently(spark, landing, lake):
    write_delivery(landing, "notes.csv", b"n\n1\n1\n2\n")
    for _ in range(2):
        load_deliveries(
            read_folder(spark, str(landing), "raw"), lake, Feed("raw", default_key=())
        )
        assert_same_rows(lake.read("notes").drop(SOURCE), [(1,), (1,), (2,)])


def test_backfills_dropped_table_and_retries_files_after_name_conflict(
    spark, landing, lake
):
    def run():
        report = run_ingestion(spark, str(landing), lake, retries=0)
        return {row.file_id: row.reason or row.action for row in report.collect()}

    lake.replace("youtube_usvideos", spark.range(3))
    write_delivery(
        landing / "corona", timestamped_name("day_wise.csv", 1, 1), b"Date\nd1\nd2\n"
    )
    write_delivery(
        landing / "corona", timestamped_name("day_wise.csv", 2, 2), b'Date\n"cut off'
    )
    write_delivery(
        landing / "youtube", timestamped_name("USvideos.csv", 1, 3), b"video_id\na\n"
    )
    assert run() == {1: "created", 2: "open_quote", 3: "name_taken"}
    assert dict(lake.overview().collect()) == {"day_wise": 2, "youtube_usvideos": 3}

    for table in lake.tables():
        lake.drop(table)
    write_delivery(
        landing / "corona", timestamped_name("day_wise.csv", 3, 4), b"Date\nd3\n"
    )
    assert run() == {1: "created", 3: "created", 4: "updated"}
    assert dict(lake.overview().collect()) == {"day_wise": 3, "youtube_usvideos": 1}


def test_earlier_file_with_different_schema_rebuilds_table_only_with_full_history(
    spark, landing, lake
):
    def load(day, content):
        write_delivery(landing, timestamped_name("day_wise.csv", day, day), content)
        ingest_covid(spark, str(landing), lake)
        return sorted(lake.read("day_wise").drop(SOURCE).collect())

    assert load(5, b"Date,Note\nd5,x\n") == [("d5", "x")]
    assert load(4, b"Date\nd4\n") == [("d4",)]
    (landing / timestamped_name("day_wise.csv", 4, 4)).unlink()
    assert load(3, b"Date,Beds\nd3,1\n") == [("d4",)]


def test_scheduled_runs_ingest_only_new_deliveries(spark, landing, lake):
    def run():
        report = run_ingestion(spark, str(landing), lake, retries=0)
        return sorted(
            report.select(
                "table_name", "action", "record_count", "table_rows"
            ).collect()
        )

    write_delivery(
        landing / "corona", "day_wise.csv", b"Date,n\nd1,1\nd2,2\nd2,3\n", day=1
    )
    write_delivery(landing / "corona", "empty.csv", b"", day=1)
    assert run() == [("day_wise", "created", 3, 2), ("empty", "skipped", None, None)]

    write_delivery(landing / "corona", "day_wise.csv", b"Date,n\nd2,4\nd3,5\n", day=2)
    write_delivery(landing / "youtube", "USvideos.csv", b"video_id\n", day=0)
    assert run() == [
        ("day_wise", "updated", 2, 3),
        ("youtube_usvideos", "created", 0, 0),
    ]
    assert run() == []
    assert lake.read(INGESTION_LOG).count() == 4
    assert_same_rows(
        lake.read("day_wise").drop(SOURCE), [("d1", 1), ("d2", 4), ("d3", 5)]
    )


def test_strict_mode_fails_before_modifying_any_table(spark, landing, lake):
    write_delivery(landing / "corona", "day_wise.csv", b"Date\nd1\n")
    write_delivery(landing / "corona", "full_grouped.csv", b"Date\nd1\n")
    write_delivery(landing / "youtube", "USvideos.csv", b"video_id\na\n")
    with pytest.raises(BadFile, match="full_grouped.csv.*bad_header"):
        run_ingestion(spark, str(landing), lake, strict=True, retry_delay=timedelta(0))
    assert lake.tables() == []


@pytest.mark.parametrize(("failures", "tables"), [(2, ["youtube_usvideos"]), (3, [])])
def test_covid_load_retries_twice_and_must_succeed_before_video_load(
    spark, landing, lake, monkeypatch, failures, tables
):
    write_delivery(landing / "youtube", "USvideos.csv", b"video_id\na\n")
    original_load, attempts = hourly.load_folder, []

    def flaky_load(session, path, target, feed, *args, **kwargs):
        attempts.append(feed.folder)
        if len(attempts) <= failures:
            raise OSError("storage is away")
        return original_load(session, path, target, feed, *args, **kwargs)

    monkeypatch.setattr(hourly, "load_folder", flaky_load)
    with nullcontext() if tables else pytest.raises(OSError, match="storage is away"):
        run_ingestion(spark, str(landing), lake, retry_delay=timedelta(0))
    assert attempts == ["corona"] * 3 + ["youtube"] * len(tables)
    assert lake.tables() == tables


def test_rejects_concurrent_runs_and_ignores_stale_locks(
    spark, landing, lake, tmp_path
):
    with exclusive_run(lake), pytest.raises(RunInProgress):
        run_ingestion(spark, str(landing), lake, retries=0)

    lock_dir = tmp_path / "lake" / "_runs.d"
    write_delivery(lock_dir, "crashed-long-ago", b"")
    with exclusive_run(lake):
        pass
    assert os.listdir(lock_dir) == ["crashed-long-ago"]
