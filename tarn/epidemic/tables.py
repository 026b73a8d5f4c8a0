"""Read the epidemic tables ingested from CSV and refresh the dashboard tables in the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tarn.concurrency import map_concurrently
from tarn.epidemic import dashboard
from tarn.ingest.feeds import EPIDEMIC_FEED
from tarn.ingest.keyed_tables import SOURCE, read_as_rows, read_feed
from tarn.operators.ranking import get_current_rows
from tarn.sources.dataset import CSV_HEADER_BY_COLUMN, REGION_TOTALS, WORLD_DAYS, Table
from tarn.sources.lake import Lake

MERGED_REGIONS = "region_totals"
MERGED_DAYS = "world_days"

_LOCATION_DATE_COLUMNS = (
    "report_date",
    "country_region",
    "province_state",
    "county",
    "state_name",
)
# The region totals table uses different count column names from all other tables.
_COUNT_COLUMN_ALIASES = {
    "cases": ("total_cases", "confirmed"),
    "deaths": ("total_deaths", "deaths"),
}


def read_loaded_records(lake: Lake) -> DataFrame:
    """Read the location, date, ``cases`` and ``deaths`` of every record in the epidemic tables ingested from CSV."""
    column_types = dict.fromkeys(_LOCATION_DATE_COLUMNS, "string") | {
        name: "double" for names in _COUNT_COLUMN_ALIASES.values() for name in names
    }
    records = read_feed(
        lake,
        EPIDEMIC_FEED,
        {
            CSV_HEADER_BY_COLUMN[name]: data_type
            for name, data_type in column_types.items()
        },
    )
    is_totals = col("table_name") == REGION_TOTALS.name
    counts = [
        when(is_totals, col(totals_column)).otherwise(col(default_column)).alias(name)
        for name, (totals_column, default_column) in _COUNT_COLUMN_ALIASES.items()
    ]
    return records.toDF("table_name", *column_types, SOURCE).select(
        "table_name", *_LOCATION_DATE_COLUMNS, *counts
    )


def read_loaded_rows(lake: Lake, table: Table) -> DataFrame:
    """Read the rows ingested from CSV into an epidemic table so far, in the schema the analyses expect."""
    stored_df = (
        lake.read(table.name) if lake.exists(table.name) else lake.spark.range(0)
    )
    return read_as_rows(stored_df, table.file_columns)


def refresh_dashboard(
    raw_regions: DataFrame, raw_world_days: DataFrame, lake: Lake
) -> DataFrame:
    """Deduplicate the raw rows, rebuild the four dashboard tables from that snapshot, and return the panels.

    All tables are staged first, so a failure leaves the existing tables intact and mutually consistent.
    """
    deduplicated_tables = {
        MERGED_REGIONS: get_current_rows(raw_regions, REGION_TOTALS.key),
        MERGED_DAYS: get_current_rows(raw_world_days, WORLD_DAYS.key),
    }
    map_concurrently(
        lake.spark,
        lambda name: lake.stage(name, deduplicated_tables[name]),
        deduplicated_tables,
    )
    lake.replace_all(
        dashboard.build_dashboard(*map(lake.read_staged, deduplicated_tables)),
        staged=list(deduplicated_tables),
    )
    return dashboard.build_panels(lake.read(MERGED_REGIONS), lake.read(MERGED_DAYS))
