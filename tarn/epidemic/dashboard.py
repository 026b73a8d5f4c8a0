"""Queries for the epidemic dashboard. Input tables are used as is, without deduplication."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from tarn.functions.numbers import percentage
from tarn.operators.ranking import top_rows

# Region name of the row that the source reports as the total of all regions.
WORLD = "World"
TOP_REGIONS = 20
MIN_CASES_FOR_RATES = 1000

TOTALS = ("total_cases", "total_deaths", "total_recovered", "active_cases")
NEW_COUNTS = ("new_cases", "new_deaths", "new_recovered")


def global_totals(regions: DataFrame) -> DataFrame:
    """Sum the totals of all regions into a single row, including any ``World`` row."""
    return regions.agg(*(F.sum(name).alias(name) for name in TOTALS))


def daily_trend(world_days: DataFrame) -> DataFrame:
    """Sum new cases, deaths and recoveries per ``report_date``, which is grouped and sorted as a string."""
    trend = world_days.groupBy("report_date").agg(
        *(F.sum(name).alias(name) for name in NEW_COUNTS)
    )
    return trend.orderBy(asc_nulls_last("report_date"))


def top_countries(regions: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    """Return the top ``k`` rows by cases, with cases as a percentage of population. Skip null and ``World`` regions."""
    return _top_regions_by_cases(
        regions.filter(col("country_region") != WORLD), k
    ).select(
        "rank",
        "country_region",
        *TOTALS,
        "population",
        percentage("total_cases", "population").alias("cases_per_population"),
    )


def outcome_rates(
    regions: DataFrame, min_cases: int = MIN_CASES_FOR_RATES, k: int = TOP_REGIONS
) -> DataFrame:
    """Return recovery and death percentages for the top ``k`` rows by cases, among those above ``min_cases``."""
    return _with_rates(regions, min_cases, k).select(
        "rank", "country_region", "recovery_rate", "death_rate"
    )


def build_dashboard(regions: DataFrame, world_days: DataFrame) -> dict[str, DataFrame]:
    """Return all dashboard DataFrames, keyed by name."""
    return {
        "global_totals": global_totals(regions),
        "daily_trend": daily_trend(world_days),
        "top_countries": top_countries(regions),
        "outcome_rates": outcome_rates(regions),
    }


def build_panels(regions: DataFrame, world_days: DataFrame) -> DataFrame:
    """Union the four dashboard results into one schema, identified by ``panel`` and labelled by date or region."""
    metrics = ("cases", "deaths", "recovered")
    totals = [col(f"total_{metric}").alias(metric) for metric in metrics]
    region = col("country_region").alias("label")
    panels = {
        "daily": daily_trend(world_days).toDF("label", *metrics),
        "totals": global_totals(regions).select(*totals),
        "countries": top_countries(regions).select(
            region, *totals, col("cases_per_population").alias("cases_pct")
        ),
        "rates": _with_rates(regions, MIN_CASES_FOR_RATES, TOP_REGIONS).select(
            region,
            *totals,
            col("recovery_rate").alias("recovery_pct"),
            col("death_rate").alias("death_pct"),
        ),
    }
    labelled_panels = (
        df.select(lit(name).alias("panel"), "*") for name, df in panels.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_panels
    )


def _top_regions_by_cases(regions: DataFrame, k: int) -> DataFrame:
    return top_rows(
        regions,
        [desc_nulls_last("total_cases"), asc_nulls_last("country_region"), "row_ord"],
        k,
    )


def _with_rates(regions: DataFrame, min_cases: int, k: int) -> DataFrame:
    return _top_regions_by_cases(
        regions.filter(col("total_cases") > min_cases), k
    ).withColumns(
        {
            "recovery_rate": percentage("total_recovered", "total_cases"),
            "death_rate": percentage("total_deaths", "total_cases"),
        }
    )
