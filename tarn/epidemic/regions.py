"""Regional metrics: weekly change, incidence, continental rates, reporting anomalies and case-to-death lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    inline,
    max_by,
    size,
    struct,
    trunc,
    var_pop,
    when,
)

from tarn.epidemic.dashboard import TOP_REGIONS, WORLD
from tarn.epidemic.series import REGION, daily_series
from tarn.functions.numbers import correlation, median_of, percentage, varies
from tarn.operators.ranking import get_current_rows, top_per_group
from tarn.operators.series import daily_window


def weekly_case_change(region_days: DataFrame) -> DataFrame:
    """Return each region's latest counts and the change in cases since its last report at least a week earlier."""
    reports = daily_series(region_days, REGION).dropna(subset="confirmed")
    unbounded_window = daily_window(REGION).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_baseline_candidate = col("day_no") <= F.max("day_no").over(unbounded_window) - 7
    change = col("confirmed") - col("base_confirmed")
    return (
        reports.withColumn("base_day", when(is_baseline_candidate, col("report_day")))
        .groupBy(*REGION)
        .agg(
            F.max("report_day").alias("report_day"),
            max_by("confirmed", "report_day").alias("confirmed"),
            max_by("deaths", "report_day").alias("deaths"),
            F.max("base_day").alias("base_day"),
            max_by("confirmed", "base_day").alias("base_confirmed"),
        )
        .withColumns(
            {
                "week_change": change,
                "week_change_pct": percentage(change, "base_confirmed"),
            }
        )
    )


def weekly_incidence_leaders(
    region_days: DataFrame, regions: DataFrame, k: int = TOP_REGIONS
) -> DataFrame:
    """Return the top ``k`` regions by new cases per 100,000 people for each week. Weeks start on Monday."""
    populations = (
        _current_regions(regions)
        .filter(col("population") > 0)
        .select(*REGION, "population")
    )
    weekly_incidence = (
        daily_series(region_days, REGION)
        .dropna(subset="new_cases")
        .groupBy(*REGION, trunc("report_day", "week").alias("week_start"))
        .agg(
            F.sum("new_cases").alias("new_cases"),
            count("*").cast("int").alias("days_reported"),
        )
        .join(populations, list(REGION))
        .withColumn("cases_per_100k", col("new_cases") * 100_000.0 / col("population"))
    )
    return top_per_group(
        weekly_incidence, ["week_start"], [desc("cases_per_100k"), *REGION], k
    ).select(
        "week_start",
        "rank",
        *REGION,
        "new_cases",
        "days_reported",
        "population",
        "cases_per_100k",
    )


def continent_rates(regions: DataFrame) -> DataFrame:
    """Return case, recovery and death rates per continent. Each rate uses only regions with both inputs non-null."""

    def rate(numerator: str, denominator: str) -> Column:
        has_both = col(numerator).isNotNull() & col(denominator).isNotNull()
        return percentage(
            F.sum(when(has_both, col(numerator))),
            F.sum(when(has_both, col(denominator))),
        )

    return (
        _current_regions(regions)
        .groupBy("continent")
        .agg(
            count("*").alias("regions"),
            F.sum("total_cases").alias("total_cases"),
            rate("total_cases", "population").alias("cases_per_population"),
            rate("total_recovered", "total_cases").alias("recovery_rate"),
            rate("total_deaths", "total_cases").alias("death_rate"),
        )
    )


def reporting_spikes(
    region_days: DataFrame,
    radius_days: int = 7,
    min_neighbours: int = 5,
    min_cases: int = 20,
    factor: float = 4,
) -> DataFrame:
    """Return days whose new cases are negative (``correction``) or far above the local median (``spike``).

    ``local_median`` covers the region's other days within ``radius_days`` and requires ``min_neighbours`` of them.
    """
    window_reports = collect_list(struct("day_no", "new_cases")).over(
        daily_window(REGION).rangeBetween(-radius_days, radius_days)
    )
    neighbour_cases = F.filter(
        "nearby", lambda report: report["day_no"] != col("day_no")
    )["new_cases"]
    cases = col("new_cases")
    anomaly_type = when(cases < 0, "correction").when(
        (cases >= min_cases) & (cases > factor * col("local_median")), "spike"
    )
    return (
        daily_series(region_days, REGION)
        .dropna(subset="new_cases")
        .withColumn("nearby", window_reports)
        .withColumn(
            "local_median",
            when(size("nearby") > min_neighbours, median_of(neighbour_cases)),
        )
        .select(
            *REGION,
            "report_day",
            "new_cases",
            "local_median",
            anomaly_type.alias("finding"),
        )
        .dropna(subset="finding")
    )


def case_death_lag(
    region_days: DataFrame, max_lag_days: int = 28, min_pairs: int = 14
) -> DataFrame:
    """Return the correlation between new cases and new deaths ``lag_days`` later, per region and lag.

    Subsequent deaths are collected with a forward-looking window to avoid a self-join.
    """
    deaths = when(
        col("new_deaths").isNotNull(),
        struct(col("day_no").alias("death_day_no"), "new_deaths"),
    )
    moments = (
        covar_pop("new_cases", "new_deaths"),
        var_pop("new_cases"),
        var_pop("new_deaths"),
    )
    return (
        daily_series(region_days, REGION)
        .withColumn(
            "ahead",
            collect_list(deaths).over(
                daily_window(REGION).rangeBetween(0, max_lag_days)
            ),
        )
        .dropna(subset="new_cases")
        .select(*REGION, "day_no", "new_cases", inline("ahead"))
        .groupBy(*REGION, (col("death_day_no") - col("day_no")).alias("lag_days"))
        .agg(
            count("*").alias("pairs"),
            when(
                varies("new_cases") & varies("new_deaths"), correlation(*moments)
            ).alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def _current_regions(regions: DataFrame) -> DataFrame:
    return get_current_rows(regions.filter(col("country_region") != WORLD), REGION)
