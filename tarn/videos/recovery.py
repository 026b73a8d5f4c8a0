"""Recover missing or corrupted video ids from thumbnail URLs so that deduplication keeps distinct videos separate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, when

from tarn.operators.ranking import get_current_rows
from tarn.sources.dataset import VIDEOS
from tarn.sources.lake import Lake
from tarn.videos.columns import CORRUPTED_VIDEO_ID

RESTORED_VIDEOS = "restored_videos"
UNRECOVERED_VIDEOS = "unrecovered_videos"

# Captures the second-to-last URL path segment if it matches the video id format.
_THUMBNAIL_ID_PATTERN = r"(?:\A|/)([A-Za-z0-9_-]{11})/[^/]*\z"


def recover_ids(videos: DataFrame, lake: Lake) -> DataFrame:
    """Recover ids, write the deduplicated rows, quarantine unrecoverable ones, and report on each invalid-id row.

    A row's ``outcome`` is ``unrecovered`` if no id was found, ``superseded`` if deduplication dropped it,
    ``updated`` if it replaced a row delivered with a valid id, and ``inserted`` otherwise.
    """
    is_invalid = coalesce("video_id", lit("")).isin("", CORRUPTED_VIDEO_ID)
    restored = videos.withColumn(
        "video_id", when(is_invalid, _extract_thumbnail_id()).otherwise(col("video_id"))
    )
    lake.replace_all(
        {
            RESTORED_VIDEOS: get_current_rows(
                restored.dropna(subset="video_id"), VIDEOS.key
            ),
            UNRECOVERED_VIDEOS: videos.filter(
                is_invalid & _extract_thumbnail_id().isNull()
            ),
        }
    )

    invalid_rows = videos.filter(is_invalid).select(
        "row_ord", "country", _extract_thumbnail_id().alias("recovered_id")
    )
    upserted = (
        lake.read(RESTORED_VIDEOS)
        .select("row_ord", *VIDEOS.key)
        .join(invalid_rows, "row_ord", "semi")
    )
    existing_keys = (
        videos.select(*VIDEOS.key).distinct().withColumn("outcome", lit("updated"))
    )
    outcomes = (
        upserted.join(existing_keys, list(VIDEOS.key), "left")
        .fillna("inserted", "outcome")
        .select("row_ord", "outcome")
    )
    default_outcome = when(col("recovered_id").isNull(), "unrecovered").otherwise(
        "superseded"
    )
    return invalid_rows.join(outcomes, "row_ord", "left").withColumn(
        "outcome", coalesce("outcome", default_outcome)
    )


def _extract_thumbnail_id() -> Column:
    return nullif(regexp_extract("thumbnail_link", _THUMBNAIL_ID_PATTERN, 1), lit(""))
