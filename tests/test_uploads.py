"""Tests for single-file uploads. All files are synthetic, and some are deliberately corrupted."""

import pytest

from tarn.ingest.uploads import apply_requests, import_csv, preview_csv, read_csv
from tarn.sources.csv_files import BadFile
from tarn.sources.dataset import REQUESTS
from tarn.sources.lake import InvalidTableName
from tests.datasets import make_dataframe, timestamp_at_hour
from tests.storage import list_active_folders
from tests.support import assert_same_rows


@pytest.fixture
def upload(tmp_path):
    def write(content: bytes) -> str:
        (tmp_path / "my upload.txt").write_bytes(content)
        return str(tmp_path / "my upload.txt")

    return write


def test_import_infers_types_and_makes_column_names_unique(lake, upload):
    content = b"a,A,,b.c,day,none\n007,1e3,TRUE, 1,2021-03-01,\nNA,9223372036854775808,false,2,,NULL\n"
    df = import_csv(lake, upload(content), "Mine")
    assert df.columns == ["a0", "A1", "_c2", "b.c", "day", "none"]
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "double",
    ]
    assert_same_rows(
        df,
        [
            (7, 1000.0, True, " 1", "2021-03-01", None),
            (None, 2.0**63, False, "2", None, None),
        ],
    )

    assert import_csv(lake, upload(b"other"), "mine").dtypes == [("other", "string")]
    assert dict(lake.overview().collect()) == {"mine": 0}


def test_preview_returns_five_rows_with_schema_inferred_from_whole_file(spark, upload):
    preview_df = preview_csv(spark, upload(b"n\n1\n2\n3\n4\n5\n6\n7.5\n"))
    assert preview_df.dtypes == [("n", "double")]
    assert [row.n for row in preview_df.collect()] == [1, 2, 3, 4, 5]


def test_reads_latin1_when_fallback_is_enabled(spark, upload):
    assert read_csv(spark, upload(b"a\ncaf\xe9\n"), latin1_fallback=True).collect() == [
        ("café",)
    ]


@pytest.mark.parametrize("content", [b"", b"a\n1,2\n", b"a\ncaf\xe9\n"])
def test_malformed_file_leaves_existing_table_unchanged(spark, lake, upload, content):
    lake.replace("mine", spark.range(2))
    with pytest.raises(BadFile):
        import_csv(lake, upload(content), "mine")
    assert lake.read("mine").count() == 2


def test_invalid_table_name_is_rejected(lake, upload):
    with pytest.raises(InvalidTableName):
        import_csv(lake, upload(b"a\n1\n"), "x; DROP TABLE y")


def test_requests_drop_existing_tables_with_their_data(spark, lake):
    lake.replace_all({"old": spark.range(5), "untouched": spark.range(1)})
    request_log = [
        ("rename", "old", None),
        ("drop", "OLD", None),
        ("drop", "old", None),
        ("upload", "new", None),
    ]
    requests = [
        {
            "request_id": n,
            "requested_at": timestamp_at_hour(0),
            "request_kind": kind,
            "target_name": name,
            "file_bytes": content,
        }
        for n, (kind, name, content) in enumerate(request_log)
    ]
    assert_same_rows(
        apply_requests(make_dataframe(spark, REQUESTS, requests), lake).drop(
            "table_name"
        ),
        [
            (0, "refused", 2, 6),
            (1, "dropped", 1, 1),
            (2, "not_found", 1, 1),
            (3, "refused", 1, 1),
        ],
    )
    assert lake.tables() == list_active_folders(lake) == ["untouched"]
