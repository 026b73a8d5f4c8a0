"""Build cleaned daily time series for regions and counties from raw records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarn.functions.dates import iso_day
from tarn.operators.series import get_current_daily_rows

REGION = ("country_region",)
COUNTY = ("state_name", "county")


def daily_series(df: DataFrame, location_columns: Sequence[str]) -> DataFrame:
    """Return the latest record per non-null location and valid ``report_day``, with the day number in ``day_no``."""
    for name in location_columns:
        df = df.filter(col(name).isNotNull())
    return get_current_daily_rows(
        df, location_columns, "report_day", iso_day(col("report_date"))
    )


def valid_new_cases(region_days: DataFrame) -> DataFrame:
    """Return each region's daily ``new_cases``, excluding nulls and negative corrections."""
    series = daily_series(region_days, REGION)
    return series.filter(col("new_cases") >= 0).select(
        *REGION, "report_day", "day_no", "new_cases"
    )
