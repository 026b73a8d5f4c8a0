"""Jobs that process a dataset's epidemic tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarn.epidemic import (
    attention,
    counties,
    curves,
    dashboard,
    forecast,
    regions,
    tables,
)
from tarn.sources.dataset import (
    CATEGORIES,
    COUNTY_DAYS,
    REGION_DAYS,
    REGION_TOTALS,
    VIDEOS,
    WORLD_DAYS,
)
from tarn.sources.lake import Lake

FORECAST_FROM = date(2021, 5, 25)
CURVES_FROM = date(2021, 2, 1)
CURVE_WEEKS = 17


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases, deaths, recoveries and active cases over the region table as is."""
    return dashboard.global_totals(REGION_TOTALS.read(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases, deaths and recoveries per day over the daily table as is."""
    return dashboard.daily_trend(WORLD_DAYS.read(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 region rows by case count, including cases relative to population."""
    return dashboard.top_countries(REGION_TOTALS.read(spark, data_dir))


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recovery and death rates for the top 20 region rows by case count."""
    return dashboard.outcome_rates(REGION_TOTALS.read(spark, data_dir))


def covid_dashboard_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge the region and daily rows, write the four dashboard results, and return the dashboard panels."""
    totals_df = REGION_TOTALS.read_as_stored(spark, data_dir)
    daily_df = WORLD_DAYS.read_as_stored(spark, data_dir)
    return tables.refresh_dashboard(totals_df, daily_df, lake or Lake.temporary(spark))


def county_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's daily new cases and their seven-day moving average."""
    return counties.new_cases(COUNTY_DAYS.read(spark, data_dir))


def state_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum confirmed cases per state and day, forward-filling county values across reporting gaps."""
    return counties.state_totals(COUNTY_DAYS.read(spark, data_dir))


def region_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's latest metrics and their week-over-week change."""
    return regions.weekly_case_change(REGION_DAYS.read(spark, data_dir))


def weekly_incidence_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 regions by new cases per capita."""
    return regions.weekly_incidence_leaders(
        REGION_DAYS.read(spark, data_dir), REGION_TOTALS.read(spark, data_dir)
    )


def continent_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case, recovery and death rates per continent."""
    return regions.continent_rates(REGION_TOTALS.read(spark, data_dir))


def reporting_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a region reported a downward correction or a backlog."""
    return regions.reporting_spikes(REGION_DAYS.read(spark, data_dir))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each region's cases and deaths at lags of up to four weeks."""
    return regions.case_death_lag(REGION_DAYS.read(spark, data_dir))


def category_case_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each category's share of trending videos with worldwide new cases."""
    return attention.category_case_correlation(
        VIDEOS.read(spark, data_dir),
        CATEGORIES.read(spark, data_dir),
        WORLD_DAYS.read(spark, data_dir),
    )


def forecast_region_cases(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast one week of new cases per region, training on the days before ``first_day``."""
    return forecast.forecast_cases(REGION_DAYS.read(spark, data_dir), first_day)


def cluster_region_curves(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CURVES_FROM,
    weeks: int = CURVE_WEEKS,
) -> DataFrame:
    """Group regions into four clusters by the shape of their epidemic curves."""
    return curves.cluster_curves(REGION_DAYS.read(spark, data_dir), first_day, weeks)


def detect_epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each region's waves of new cases and return their start, peak and end."""
    return curves.detect_waves(REGION_DAYS.read(spark, data_dir))
