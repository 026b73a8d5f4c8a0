"""Tests for Python worker memory usage when parsing a large batch of CSV files. All files are synthetic."""

from datetime import datetime, timezone
from functools import wraps

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tarn.functions import csv_text
from tarn.plans import files
from tarn.sources.dataset import DELIVERIES
from tests.support import assert_same_rows, settings

FILES, RECORDS, PIECE_BYTES = 200, 20, 64 * 1024
DESCRIPTION = "x" * 1000


@pytest.fixture
def data_dir(spark, tmp_path):
    """Yield a dataset of video CSV files that the parser receives as one batch of about 60 chunks."""
    content = "video_id,description\n" + "".join(
        f"v{n},{DESCRIPTION}\n" for n in range(1, RECORDS + 1)
    )
    metadata = {
        "arrived_at": datetime(2021, 3, 1, tzinfo=timezone.utc),
        "folder": "youtube",
        "file_name": "USvideos.csv",
    }
    rows = [
        {"file_id": n, **metadata, "file_bytes": content.encode()} for n in range(FILES)
    ]
    pq.write_table(pa.Table.from_pylist(rows), DELIVERIES.path(tmp_path))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield str(tmp_path)


@pytest.fixture
def piled_up_bytes(tmp_path, monkeypatch):
    """Return a callable that reports a worker's peak Arrow memory growth since its first chunk, sampled per chunk."""
    log_path = str(tmp_path / "growth")
    original_describe = csv_text._describe
    allocated_bytes = []

    def instrumented_describe(*args):
        allocated_bytes.append(pa.total_allocated_bytes())
        with open(log_path, "a") as log_file:
            print(allocated_bytes[-1] - allocated_bytes[0], file=log_file)
        return original_describe(*args)

    monkeypatch.setattr(csv_text, "_describe", instrumented_describe)
    monkeypatch.setattr(csv_text, "_PIECE_BYTES", PIECE_BYTES)
    return lambda: max(map(int, (tmp_path / "growth").read_text().split()))


@pytest.fixture
def largest_batch_bytes(tmp_path, monkeypatch):
    """Return a callable that reports the size of the largest Arrow batch Spark has sent to a worker."""
    log_path = str(tmp_path / "batches")
    original_arrow_udf = arrow_udf

    def log_batch_size(batch):
        with open(log_path, "a") as log_file:
            print(sum(column.nbytes for column in batch), file=log_file)
        return batch

    def instrumented_arrow_udf(func, schema):
        return original_arrow_udf(
            wraps(func)(lambda batches: func(map(log_batch_size, batches))), schema
        )

    monkeypatch.setattr(F, "arrow_udf", instrumented_arrow_udf)
    return lambda: max(map(int, (tmp_path / "batches").read_text().split()))


def test_worker_input_batch_size_is_bounded(spark, tmp_path, largest_batch_bytes):
    file_count, record_count = 30, 1000
    content = "video_id,description\n" + "".join(
        f"v{n},{DESCRIPTION}\n" for n in range(1, record_count + 1)
    )
    file = {
        "folder": "youtube",
        "file_name": "USvideos.csv",
        "file_bytes": content.encode(),
    }
    pq.write_table(
        pa.Table.from_pylist([{"file_id": n, **file} for n in range(file_count)]),
        DELIVERIES.path(tmp_path),
    )

    expected = [
        (file_id, n, f"v{n}", DESCRIPTION)
        for file_id in range(file_count)
        for n in range(1, record_count + 1)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        records_df = files.read_video_records(spark, str(tmp_path))
        assert_same_rows(
            records_df.select("file_id", "record_no", "video_id", "description"),
            expected,
        )
    assert largest_batch_bytes() < 6 * 1024 * 1024


def test_files_to_row_tables_uses_bounded_memory(spark, data_dir, piled_up_bytes):
    assert (
        sum(
            row.row_count
            for row in files.files_to_row_tables(spark, data_dir).collect()
        )
        == FILES * RECORDS
    )
    assert piled_up_bytes() < 8 * PIECE_BYTES


def test_video_records_preserve_file_id_and_record_no_with_bounded_memory(
    spark, data_dir, piled_up_bytes
):
    records_df = files.read_video_records(spark, data_dir).select(
        "file_id", "record_no", "video_id", "description"
    )
    expected = [
        (file_id, n, f"v{n}", DESCRIPTION)
        for file_id in range(FILES)
        for n in range(1, RECORDS + 1)
    ]
    assert_same_rows(records_df, expected)
    assert piled_up_bytes() < 8 * PIECE_BYTES
