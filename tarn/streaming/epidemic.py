"""Streaming jobs over epidemic rows. Write volume scales with the batch size, not the table size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tarn.epidemic.dashboard import NEW_COUNTS
from tarn.ingest.row_batches import upsert_latest, upsert_with_totals
from tarn.sources.dataset import COUNTY_DAYS, REGION_DAYS
from tarn.sources.lake import Lake
from tarn.streaming.runner import start

CURRENT_COUNTY_DAYS = "county_days"
LIVE_DAILY_TREND = "live_daily_trend"


def ingest_counties(
    county_days: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest load's row per county and day into ``CURRENT_COUNTY_DAYS``, regardless of arrival order."""

    def upsert_batch(batch: DataFrame, _: int) -> None:
        upsert_latest(lake, CURRENT_COUNTY_DAYS, batch, COUNTY_DAYS.key)

    return start(county_days, lake, CURRENT_COUNTY_DAYS, upsert_batch, every)


def daily_trend(
    region_days: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_DAILY_TREND``: daily totals of the regions' latest reports. Revisions replace earlier values."""
    measures = {"regions": lit(1)} | {name: col(name) for name in NEW_COUNTS}

    def update_trend(batch: DataFrame, batch_id: int) -> None:
        daily_totals = upsert_with_totals(
            lake,
            LIVE_DAILY_TREND,
            batch,
            batch_id,
            REGION_DAYS.key,
            ["report_date"],
            measures,
        )
        lake.replace(LIVE_DAILY_TREND, daily_totals)

    projected = region_days.select(
        "row_ord", "loaded_at", *REGION_DAYS.key, *NEW_COUNTS
    )
    return start(projected, lake, LIVE_DAILY_TREND, update_trend, every)
