"""Tests for segmented keyed tables: write amplification, crash recovery and cleanup after long streams."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tarn.plans import equivalent_sql
from tarn.scratch import shared_folder
from tarn.sources.database import Database
from tarn.sources.dataset import COUNTY_DAYS, REGION_DAYS
from tarn.sources.filesystem import Location
from tarn.sources.segments import (
    MIN_SEGMENTS_TO_COMPACT,
    MergeRule,
    select_segments_to_compact,
    segment_name,
)
from tarn.streaming import epidemic
from tests.storage import list_active_folders, reopen_with_empty_catalog
from tests.support import assert_matches_sql, physical_plan
from tests.test_lake import SimulatedCrash, crash_after_calls

SUM_MERGE_RULE = MergeRule(["key"], combined={"n": "sum(n)"})


def write_one_file_per_load(table, sample_dir, data_dir, num_loads):
    """Write consecutive loads from the middle of the sample, one file each, and return the total row count."""
    rows = pq.read_table(table.path(sample_dir))
    load_times = rows["loaded_at"].unique().sort()
    loads = [
        rows.filter(pc.equal(rows["loaded_at"], time))
        for time in load_times[len(load_times) // 2 :][:num_loads]
    ]
    Path(table.path(data_dir)).mkdir(parents=True)
    for index, load in enumerate(loads):
        pq.write_table(load, f"{table.path(data_dir)}/{index:02}.parquet")
    assert len(loads) == num_loads
    return sum(map(len, loads))


def test_streaming_write_amplification_is_bounded(
    spark, sample_dir, lake, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "data")
    create_table = Database.create_table
    written_counts = []
    input_count = write_one_file_per_load(COUNTY_DAYS, sample_dir, data_dir, 24)

    def create_table_spy(database, table, *args):
        create_table(database, table, *args)
        files = Path(database.path.removeprefix("file:"), table).rglob("*.parquet")
        written_counts.append(sum(pq.read_metadata(file).num_rows for file in files))

    monkeypatch.setattr(Database, "create_table", create_table_spy)
    epidemic.ingest_counties(
        COUNTY_DAYS.stream(spark, data_dir, batch_bytes=1), lake
    ).awaitTermination()
    assert len(written_counts) > 24
    assert sum(written_counts) <= 2.5 * input_count
    assert (
        sum(written_counts) - lake.read_stored(epidemic.CURRENT_COUNTY_DAYS).count()
        <= 1.5 * input_count
    )
    assert (
        len(lake.segments(epidemic.CURRENT_COUNTY_DAYS)) <= 2 * MIN_SEGMENTS_TO_COMPACT
    )

    columns = [*COUNTY_DAYS.key, "row_ord", "loaded_at", "confirmed", "deaths"]
    stored_df = lake.read(epidemic.CURRENT_COUNTY_DAYS).select(columns)
    assert_matches_sql(
        stored_df, equivalent_sql()["stream_ingest_covid"], data_dir, [COUNTY_DAYS]
    )


def test_write_amplification_is_bounded_over_a_year_of_hourly_batches():
    sizes = {segment_name(0): 10**6}
    rows_rewritten = 0
    max_segments = 0
    for batch_no in range(1, 8761):
        to_compact = select_segments_to_compact(sizes)
        sizes[segment_name(batch_no)] = 1
        if to_compact:
            sizes[to_compact[-1]] = sum(map(sizes.pop, to_compact))
            rows_rewritten += sizes[to_compact[-1]]
        max_segments = max(max_segments, len(sizes))
    assert rows_rewritten < 6 * 8760
    assert max_segments < 4 * MIN_SEGMENTS_TO_COMPACT


def test_ten_batches_produce_correct_totals_and_leave_no_scratch_data(
    spark, sample_dir, lake, tmp_path
):
    data_dir = str(tmp_path / "data")
    scratch_dir = Path(shared_folder(spark))
    write_one_file_per_load(REGION_DAYS, sample_dir, data_dir, 10)
    paths_before = set(scratch_dir.rglob("*"))
    epidemic.daily_trend(
        REGION_DAYS.stream(spark, data_dir, batch_bytes=1), lake
    ).awaitTermination()
    assert set(scratch_dir.rglob("*")) <= paths_before
    trend_df = lake.read(epidemic.LIVE_DAILY_TREND)
    assert_matches_sql(
        trend_df, equivalent_sql()["stream_daily_trend"], data_dir, [REGION_DAYS]
    )


@pytest.mark.parametrize("moves", [0, 1])
def test_replay_or_interrupted_compaction_does_not_double_count(
    spark, lake, tmp_path, monkeypatch, moves
):
    for batch_no in (0, 1, 1):
        lake.merge(
            "counts",
            spark.sql("SELECT CAST(NULL AS string) AS key, 1L AS n"),
            SUM_MERGE_RULE,
            batch_no,
        )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_calls(patch, moves, Location, "move_to")
        lake.compact("counts")

    for restarted in (reopen_with_empty_catalog(lake, tmp_path), lake):
        assert restarted.read("counts").collect() == [(None, 2)]
        restarted.merge(
            "counts",
            spark.sql("SELECT 'replayed' AS key, 1L AS n"),
            SUM_MERGE_RULE,
            batch_no=1,
        )
        assert restarted.read("counts").collect() == [(None, 2)]
        assert "Exchange" not in physical_plan(restarted.read("counts"))
        assert list_active_folders(restarted) == ["counts"]
