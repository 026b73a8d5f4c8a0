"""Jobs that merge a dataset's ingested rows.

For jobs that need a target table and an incoming batch, rows loaded at or after ``batch_from`` form the batch.
Earlier rows form the target table, unless the job is given a lake that already contains it.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarn.epidemic.dashboard import TOTALS
from tarn.epidemic.series import COUNTY
from tarn.ingest import compaction
from tarn.ingest.row_batches import BatchedLoad, upsert_table
from tarn.operators import history, merge
from tarn.scratch import checkpoint
from tarn.sources.dataset import (
    COUNTY_DAYS,
    PROVINCE_DAYS,
    REGION_DAYS,
    REGION_TOTALS,
    VIDEOS,
    Table,
)
from tarn.sources.lake import HiddenTableName, Lake
from tarn.videos.columns import has_valid_id
from tarn.videos.recovery import recover_ids

BATCH_FROM = datetime(2021, 4, 1, tzinfo=timezone.utc)
BATCH_BOUNDARIES = (BATCH_FROM, datetime(2021, 5, 1, tzinfo=timezone.utc))
HORIZON = datetime(2021, 5, 1, tzinfo=timezone.utc)

_OUTPUT_COLUMNS = ("row_ord", "country", "video_id", "trending_date", "views")


def upsert_videos(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    batch_from: datetime = BATCH_FROM,
) -> DataFrame:
    """Upsert a batch into the video table, preferring incoming rows, and return each video's merge outcome."""
    output_columns = ("trending_date", "title", "views", "outcome")
    return _merge_batch(
        VIDEOS, spark, data_dir, lake, batch_from, "incoming", output_columns
    )


def upsert_provinces(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    batch_from: datetime = BATCH_FROM,
) -> DataFrame:
    """Upsert a batch into the province series and return each key's merge outcome. Keys are often partly null."""
    output_columns = ("confirmed", "deaths", "recovered", "outcome")
    return _merge_batch(
        PROVINCE_DAYS, spark, data_dir, lake, batch_from, "incoming", output_columns
    )


def insert_only_counties(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    batch_from: datetime = BATCH_FROM,
) -> DataFrame:
    """Insert only a batch's new keys into the county series, and count the ignored rows."""
    output_columns = (
        "confirmed",
        "deaths",
        (col("outcome") == "inserted").alias("inserted"),
        "ignored_rows",
    )
    return _merge_batch(
        COUNTY_DAYS,
        spark,
        data_dir,
        lake,
        batch_from,
        "existing",
        output_columns,
        series=COUNTY,
    )


def positional_merge(
    spark: SparkSession, data_dir: str, batch_from: datetime = BATCH_FROM
) -> DataFrame:
    """Merge existing and incoming video rows by position within each country, then drop exact duplicates."""
    existing_df, incoming_df = _split_existing_and_incoming(
        VIDEOS.read_as_stored(spark, data_dir), batch_from
    )
    return merge.positional_merge(
        existing_df,
        incoming_df,
        ["video_id"],
        "row_ord",
        within=["country"],
        ignore=["loaded_at"],
        keep=_OUTPUT_COLUMNS,
    )


def distinct_union_videos(
    spark: SparkSession, data_dir: str, batch_from: datetime = BATCH_FROM
) -> DataFrame:
    """Union existing and incoming video rows, dropping only exact duplicates to preserve the trending history."""
    existing_df, incoming_df = _split_existing_and_incoming(
        VIDEOS.read_as_stored(spark, data_dir), batch_from
    )
    return merge.distinct_union(
        existing_df, incoming_df, "row_ord", ignore=["loaded_at"], keep=_OUTPUT_COLUMNS
    )


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    boundaries: Sequence[datetime] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Simulate failure recovery: interrupt a region series load between staging and publishing, then rerun it.

    The two runs share no state other than the files. Returns snapshots of the table as visible to readers after
    the interruption (``stopped``) and after the rerun (``finished``).
    """
    lake = lake or Lake.temporary(spark)
    source_df = REGION_DAYS.read_as_stored(spark, data_dir)
    table_name = "recovery_drill"

    def label_snapshot(label: str, snapshot_df: DataFrame) -> DataFrame:
        return snapshot_df.select(
            lit(label).alias("moment"),
            *REGION_DAYS.key,
            "row_ord",
            "confirmed",
            "deaths",
        )

    interrupted_load = BatchedLoad(
        lake, table_name, source_df, REGION_DAYS.key, boundaries
    )
    interrupted_load.stage(0)
    lake.publish(table_name)
    interrupted_load.stage(1)
    stopped_df = checkpoint(label_snapshot("stopped", lake.read(table_name)))

    finished_df = BatchedLoad(
        lake.reopened(), table_name, source_df, REGION_DAYS.key, boundaries
    ).run()
    return stopped_df.union(label_snapshot("finished", finished_df))


def compact_lake_table(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    horizon: datetime = HORIZON,
) -> DataFrame:
    """Append all video loads unmerged, purge rows not visible as of ``horizon`` or later, and return the rest."""
    lake = lake or Lake.temporary(spark)
    table_name = "video_loads"
    if not lake.exists(table_name):
        compaction.append_loads(
            lake, table_name, VIDEOS.read_as_stored(spark, data_dir)
        )
    retained_df = compaction.with_superseded_at(
        compaction.compact(lake, table_name, VIDEOS.key, horizon), VIDEOS.key
    )
    return retained_df.select(
        "row_ord", "loaded_at", *VIDEOS.key, "views", "superseded_at"
    )


def recover_video_ids(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Recover missing video IDs from thumbnail URLs before the merge, and return each affected row's outcome."""
    return recover_ids(
        VIDEOS.read_as_stored(spark, data_dir), lake or Lake.temporary(spark)
    )


def merge_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and unchanged keys in each load of the county series."""
    return history.change_audit(
        COUNTY_DAYS.read(spark, data_dir), COUNTY_DAYS.key, ["confirmed", "deaths"]
    )


def region_version_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store every version of each region's totals with its validity interval (SCD Type 2)."""
    versions_df = history.version_history(
        REGION_TOTALS.read(spark, data_dir), REGION_TOTALS.key, TOTALS
    )
    return (lake or Lake.temporary(spark)).replace("region_history", versions_df)


def video_label_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store the history of each video's title, channel and category, which the video upsert overwrites."""
    videos_df = VIDEOS.read(spark, data_dir).filter(has_valid_id())
    versions_df = history.version_history(
        videos_df, VIDEOS.key, ["title", "channel_title", "category_id"]
    )
    return (lake or Lake.temporary(spark)).replace("video_history", versions_df)


def global_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global totals of the merged region table as of each load."""
    totals_df = history.totals_as_of(
        REGION_TOTALS.read(spark, data_dir), REGION_TOTALS.key, TOTALS
    )
    return totals_df.withColumnRenamed("table_rows", "regions")


def _split_existing_and_incoming(
    rows: DataFrame, batch_from: datetime
) -> tuple[DataFrame, DataFrame]:
    return rows.filter(col("loaded_at") < batch_from), rows.filter(
        col("loaded_at") >= batch_from
    )


def _merge_batch(
    table: Table,
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None,
    batch_from: datetime,
    prefer: merge.Side,
    reported: Sequence[Column | str],
    series: Sequence[str] = (),
) -> DataFrame:
    """Merge the batch into the lake table; return each key's retained ``row_ord`` and the ``reported`` columns."""
    lake = lake or Lake.temporary(spark)
    if not lake.exists(table.name):
        # Initialize the table as a view of the earlier rows, so they are written only once, after the merge.
        lake.attach(HiddenTableName(table.name), table.path(data_dir))
        lake.create_view(
            table.name,
            HiddenTableName(table.name),
            f"loaded_at < TIMESTAMP '{batch_from.isoformat()}'",
        )
    _, incoming_df = _split_existing_and_incoming(
        table.read_as_stored(spark, data_dir), batch_from
    )
    return upsert_table(
        lake, table.name, incoming_df, table.key, prefer, series
    ).select(*table.key, "row_ord", *reported)
