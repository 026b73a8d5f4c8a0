"""Check the jobs on archived CSV files against a reference model that processes files sequentially."""

import json
from collections import Counter

import pytest

from tarn.ingest.feeds import COUNTRIES, FEEDS, country_table
from tarn.ingest.row_tables import write_row_tables
from tarn.plans import equivalent_sql, files, streams
from tarn.plans.merges import BATCH_FROM
from tarn.sources.csv_files import LARGE_FILE_SETTING
from tarn.sources.dataset import (
    CATEGORIES,
    DELIVERIES,
    REGION_TOTALS,
    REQUESTS,
    ROW_TABLES,
    VIDEO_FILE_COLUMNS,
    VIDEOS,
    WORLD_DAYS,
)
from tests import csv_model
from tests.csv_model import boolean, integer, whole_number
from tests.datasets import make_dataframe, timestamp_at_hour, read_rows, write_dataset
from tests.support import (
    NO_COALESCE_OR_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    settings,
)


@pytest.fixture(scope="module")
def checked(sample_dir):
    return csv_model.validate_deliveries(read_rows(DELIVERIES, sample_dir))


@pytest.fixture(scope="module")
def requests(sample_dir):
    """Return requests in chronological order, each with its table name (None if invalid) and parsed file."""
    rows = sorted(
        read_rows(REQUESTS, sample_dir),
        key=lambda row: (row["requested_at"], row["request_id"]),
    )
    return [
        (
            row["request_id"],
            row["request_kind"],
            (
                row["target_name"].lower()
                if csv_model.is_valid_identifier(row["target_name"])
                else None
            ),
            csv_model.parse(row["file_bytes"]),
        )
        for row in rows
    ]


@pytest.fixture(params=["whole", "cut"])
def either_way(request, spark):
    """Run a test once with the default settings and once with larger files split into chunks."""
    with settings(
        spark,
        (
            {LARGE_FILE_SETTING: "1500", **NO_COALESCE_OR_BROADCAST_CONF}
            if request.param == "cut"
            else {}
        ),
    ):
        yield


def assert_lake_matches_uploads(lake, uploads):
    assert lake.tables() == sorted(uploads)
    for table, file in uploads.items():
        stored_df = lake.read(table)
        types = [
            csv_model.infer_column_type([row[i] for row in file.padded()])
            for i in range(len(file.header))
        ]
        parsers = {
            "bigint": integer,
            "double": csv_model.number,
            "boolean": boolean,
            "string": lambda text: text,
        }
        assert [data_type for _, data_type in stored_df.dtypes] == types
        assert_same_rows(
            stored_df,
            [
                [parsers[dtype](value) for dtype, value in zip(types, row)]
                for row in file.padded()
            ],
        )


def test_validate_landing_files(spark, sample_dir, checked):
    def count_records(file):
        return len(file.records), sum(
            len(record) < len(file.header) for record in file.records
        )

    expected = [
        (
            d.file_id,
            d.table,
            d.size,
            d.file.is_utf8,
            d.status,
            *(count_records(d.file) if d.status == "ok" else (None, None)),
        )
        for d in checked
    ]
    assert_same_rows(files.validate_landing_files(spark, sample_dir), expected)


def test_read_video_records(spark, sample_dir, checked, either_way):
    expected = [
        (
            d.file_id,
            record_no,
            *(row.get(name) for name in ("video_id", "title", "tags", "description")),
            integer(row.get("category_id")),
            integer(row.get("views")),
            boolean(row.get("comments_disabled")),
        )
        for d in checked
        if d.folder == "youtube" and d.status == "ok"
        for record_no, row in enumerate(d.file.rows(), start=1)
    ]
    assert_same_rows(files.read_video_records(spark, sample_dir), expected)


def test_schema_drift_report(spark, sample_dir, checked):
    baselines, expected = {}, []
    for d in (d for d in checked if d.status == "ok"):
        current = {
            name: position for position, name in enumerate(d.file.header, start=1)
        }
        baseline = baselines.setdefault(d.table, current)
        for name in current | baseline:
            if current.get(name) != baseline.get(name):
                drift = (
                    "added"
                    if name not in baseline
                    else "missing" if name not in current else "moved"
                )
                expected.append(
                    (
                        d.file_id,
                        d.table,
                        name,
                        drift,
                        baseline.get(name),
                        current.get(name),
                        d.fits,
                    )
                )
    assert_same_rows(files.schema_drift_report(spark, sample_dir), expected)


def test_widened_table_schemas(spark, sample_dir, checked):
    tables = {}
    for d in (d for d in checked if d.fits):
        for name, values in tables.setdefault(
            d.table, {name: [] for name in d.file.header}
        ).items():
            values += [row[name] for row in d.file.rows()]
    expected = [
        (
            table,
            name,
            position,
            csv_model.infer_column_type(values),
            sum(value is not None for value in values),
        )
        for table, columns in tables.items()
        for position, (name, values) in enumerate(columns.items(), start=1)
    ]
    assert_same_rows(files.widened_table_schemas(spark, sample_dir), expected)


def test_files_to_video_summary(spark, sample_dir, checked):
    category_names = {
        row["category_id"]: row["category_name"]
        for row in read_rows(CATEGORIES, sample_dir)
    }
    expected = []
    for table, stored in csv_model.load(checked, "youtube")[0].items():
        rows = [
            [
                whole_number(row.get(name))
                for name in ("category_id", "views", "likes", "comment_count")
            ]
            for _, _, row in stored.values()
        ]
        categories = sorted(
            category_names.get(category, str(category))
            for category, *_ in rows
            if category is not None
        )
        rates = [
            sum(engagements) / views * 100
            for _, views, *engagements in rows
            if views and None not in engagements
        ]
        views = sum(row[1] or 0 for row in rows)
        expected.append(
            (
                table,
                len(rows),
                views,
                max(categories, key=categories.count),
                sum(rates) / len(rates),
            )
        )
    assert_same_rows(files.files_to_video_summary(spark, sample_dir), expected)


def test_files_to_covid_dashboard(spark, sample_dir, checked, tmp_path):
    tables = csv_model.load(checked, "corona")[0]

    def build_rows(table, key_header, metric_headers):
        return [
            {
                table.key[0]: row[key_header],
                **{
                    name: whole_number(row[header])
                    for name, header in metric_headers.items()
                },
            }
            for _, _, row in tables[table.name].values()
        ]

    metrics = ("cases", "deaths", "recovered")
    totals_headers = {
        "population": "Population",
        **{f"total_{name}": f"Total{name.title()}" for name in metrics},
    }
    rows = {
        REGION_TOTALS: build_rows(REGION_TOTALS, "Country/Region", totals_headers),
        WORLD_DAYS: build_rows(
            WORLD_DAYS, "Date", {f"new_{name}": f"New {name}" for name in metrics}
        ),
    }
    dashboard_df = files.files_to_covid_dashboard(spark, sample_dir)
    assert_matches_sql(
        dashboard_df,
        equivalent_sql()["covid_dashboard_refresh"],
        write_dataset(tmp_path, rows),
    )


def test_files_to_lake_profile(spark, sample_dir, checked):
    expected = []
    for feed in FEEDS:
        for table, stored in csv_model.load(checked, feed.folder)[0].items():
            loaded_files = [d.file for d in checked if d.fits and d.table == table]
            for position, name in enumerate(loaded_files[0].header, start=1):
                inferred_type = csv_model.infer_column_type(
                    [row[name] for file in loaded_files for row in file.rows()]
                )
                data_type = "string" if name in feed.text_columns else inferred_type
                null_count = sum(row[name] is None for _, _, row in stored.values())
                expected.append(
                    (table, name, position, data_type, len(stored), null_count)
                )
    assert_same_rows(files.files_to_lake_profile(spark, sample_dir), expected)


def test_row_tables_contain_all_valid_records_in_delivery_order(
    spark, sample_dir, checked, tmp_path, either_way
):
    arrival_times = {
        row["file_id"]: row["arrived_at"].replace(tzinfo=None)
        for row in read_rows(DELIVERIES, sample_dir)
    }
    parsers = {
        "bigint": whole_number,
        "double": csv_model.number,
        "boolean": boolean,
        "string": lambda text: text,
    }
    records = [(d, row) for d in checked if d.status == "ok" for row in d.file.rows()]
    report = files.files_to_row_tables(spark, sample_dir, str(tmp_path))
    row_counts = dict(report.select("table_name", "row_count").collect())
    assert row_counts == Counter(
        VIDEOS.name if d.folder == "youtube" else d.table for d, _ in records
    )

    for table in ROW_TABLES:
        sources = (
            {country_table(code): [code] for code in COUNTRIES}
            if table is VIDEOS
            else {table.name: []}
        )
        expected = [
            (
                row_ord,
                arrival_times[d.file_id],
                *sources[d.table],
                *(
                    parsers[dtype](row.get(header))
                    for header, dtype in table.file_columns.values()
                ),
            )
            for row_ord, (d, row) in enumerate(records, start=1)
            if d.table in sources
        ]
        assert row_counts[table.name] == len(expected) > 0
        assert_same_rows(table.read_as_stored(spark, str(tmp_path)), expected)


def test_row_table_is_written_for_any_valid_file_name(spark, tmp_path):
    synthetic_files = [
        ("corona", "_beds.csv", b"Date,Country/Region,No. of beds\n007,Oslin,1\n"),
        (
            "corona",
            "_beds.csv",
            b"row_ord,Country/Region,Date,No. of beds\nx,Brevia,008,1.5\n",
        ),
        ("corona", "trending_videos.csv", b"Date,Country/Region\nd1,Oslin\n"),
        ("youtube", "BRvideos.csv", b"video_id\na\n"),
    ]
    rows = [
        dict(
            file_id=i,
            arrived_at=timestamp_at_hour(i),
            folder=folder,
            file_name=name,
            file_bytes=content,
        )
        for i, (folder, name, content) in enumerate(synthetic_files)
    ]
    tables = write_row_tables(make_dataframe(spark, DELIVERIES, rows), str(tmp_path))
    beds_df = tables["corona-_beds"].drop("loaded_at")
    assert beds_df.columns == [
        "row_ord",
        "Date",
        "Country/Region",
        "No. of beds",
        "row_ord3",
    ]
    assert_same_rows(
        beds_df, [(1, "007", "Oslin", 1.0, None), (2, "008", "Brevia", 1.5, "x")]
    )
    assert tables["corona-trending_videos"].count() == 1
    assert tables[VIDEOS.name].select("row_ord", "country", "video_id").collect() == [
        (4, "BR", "a")
    ]


def test_lake_preview_includes_all_feed_and_upload_tables(
    spark, sample_dir, checked, requests
):
    headers = {d.table: d.file.header for d in reversed(checked) if d.fits}
    tables = {
        table: ("feed", headers[table], [row for _, _, row in stored.values()])
        for feed in FEEDS
        for table, stored in csv_model.load(checked, feed.folder)[0].items()
    }
    for _, kind, table, file in requests:
        if table and kind == "drop":
            tables.pop(table, None)
        elif table and kind == "upload" and not file.damage:
            tables[table] = "upload", range(len(file.header)), file.padded()

    def matches_raw(value, text):
        return value == text or (
            value is not None
            and value in (integer(text), csv_model.number(text), boolean(text))
        )

    actual = files.preview_lake_tables(spark, sample_dir).collect()
    expected = [
        (table, sample_no, origin, len(rows), len(header))
        for table, (origin, header, rows) in tables.items()
        for sample_no in range(bool(rows), min(len(rows), 5) + 1)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    for row in (row for row in actual if row.sample_no):
        (_, header, rows), values = (
            tables[row.table_name],
            json.loads(row.row_json).values(),
        )
        assert any(
            all(
                matches_raw(value, raw[name])
                for value, name in zip(values, header, strict=True)
            )
            for raw in rows
        )


def test_incremental_load_matches_full_load(spark, sample_dir, checked, lake):
    initial_ids = {
        row["file_id"]
        for row in read_rows(DELIVERIES, sample_dir)
        if row["arrived_at"] < BATCH_FROM
    }
    before = csv_model.load(
        [d for d in checked if d.file_id in initial_ids], "youtube"
    )[0]
    report = files.incremental_video_load(spark, sample_dir, lake)
    expected = []
    for table, stored in csv_model.load(checked, "youtube")[0].items():
        outcomes = Counter(
            (key in before.get(table, {}), file_id in initial_ids)
            for key, (file_id, *_) in stored.items()
        )
        expected.append(
            (table, outcomes[True, True], outcomes[True, False], outcomes[False, False])
        )
        assert_same_rows(
            lake.read(table).select(
                "video_id", "_source.file_id", "_source.record_no", "description"
            ),
            [
                (row["video_id"], file_id, record_no, row["description"])
                for file_id, record_no, row in stored.values()
            ],
        )
    assert_same_rows(report, expected)


def test_stream_ingest_videos(spark, sample_dir, checked):
    def has_video_columns(delivery):
        return delivery.status == "ok" and set(delivery.file.header) == set(
            VIDEO_FILE_COLUMNS
        )

    expected = [
        (
            table,
            row["video_id"],
            file_id,
            record_no,
            row["title"],
            integer(row["views"]),
        )
        for table, stored in csv_model.load(checked, "youtube", has_video_columns)[
            0
        ].items()
        for file_id, record_no, row in stored.values()
    ]
    assert_same_rows(streams.stream_ingest_videos(spark, sample_dir), expected)


def test_stream_ingest_covid_files(spark, sample_dir, checked):
    assert_same_rows(
        streams.stream_ingest_covid_files(spark, sample_dir),
        csv_model.expected_epidemic_records(checked),
    )


def test_preview_uploads(spark, sample_dir, requests, either_way):
    expected = [
        (request_id, record_no, column_no, *cell)
        for request_id, kind, _, file in requests
        if kind == "upload"
        for record_no, record in enumerate(file.padded()[:5], start=1)
        for column_no, cell in enumerate(zip(file.header, record), start=1)
    ]
    assert_same_rows(files.preview_uploads(spark, sample_dir), expected)


def test_infer_csv_schemas(spark, sample_dir, requests, either_way):
    expected = []
    for request_id, kind, _, file in requests:
        for position, name in enumerate(file.header if kind == "upload" else []):
            values = [row[position] for row in file.padded()]
            expected.append(
                (
                    request_id,
                    position + 1,
                    name,
                    csv_model.infer_column_type(values),
                    values.count(None),
                )
            )
    assert_same_rows(files.infer_csv_schemas(spark, sample_dir), expected)


def test_import_csv(spark, sample_dir, requests, lake, either_way):
    tables, latest_ids, expected = {}, {}, []
    for request_id, kind, table, file in requests:
        if kind != "upload":
            continue
        if table is None or file.damage:
            expected.append(
                (
                    request_id,
                    table,
                    "bad_file" if table else "bad_name",
                    None,
                    None,
                    None,
                )
            )
            continue
        counts = (
            len(file.records),
            len(file.header),
            sum(row.count(None) for row in file.padded()),
        )
        expected.append(
            (request_id, table, "replaced" if table in tables else "created", *counts)
        )
        tables[table], latest_ids[table] = file, request_id

    assert_same_rows(
        files.import_csv(spark, sample_dir, lake),
        [(*row, row[0] in latest_ids.values()) for row in expected],
    )
    assert_lake_matches_uploads(lake, tables)


def test_uploads_and_drops_apply_to_existing_tables_across_runs(
    spark, sample_dir, requests, lake
):
    tables = {}
    for conf in ({}, NO_COALESCE_OR_BROADCAST_CONF):
        expected = []
        for request_id, kind, table, file in requests:
            if table and kind == "drop":
                outcome = "dropped" if tables.pop(table, None) else "not_found"
            elif table and kind == "upload" and not file.damage:
                outcome = "replaced" if table in tables else "created"
                tables[table] = file
            else:
                outcome = "refused"
            expected.append(
                (
                    request_id,
                    table,
                    outcome,
                    len(tables),
                    sum(len(file.records) for file in tables.values()),
                )
            )
        with settings(spark, conf):
            assert_same_rows(files.manage_tables(spark, sample_dir, lake), expected)
    assert_lake_matches_uploads(lake, tables)
