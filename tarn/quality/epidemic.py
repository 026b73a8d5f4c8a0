"""Timeliness and consistency checks for the epidemic tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, struct, when

from tarn.functions.dates import iso_day, utc_day
from tarn.functions.numbers import percentage
from tarn.functions.rows import prepend_key_hash
from tarn.operators.groups import repartition_by_group
from tarn.operators.profile import union_table_results
from tarn.operators.ranking import get_current_rows
from tarn.sources.dataset import DELIVERY_COLUMNS, PROVINCE_DAYS, REGION_DAYS


def late_arrivals(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Return a histogram of days from report date to arrival, for tables given as ``name: (df, keys)``.

    ``first_reports`` counts the rows that introduced a new key, and ``arrived_pct`` is the cumulative percentage
    of the table's rows with a known delay. Each table's keys must include ``report_date``.
    """
    histogram = union_table_results(
        {name: _count_arrival_delays(df, keys) for name, (df, keys) in tables.items()}
    )
    known_delay_count = when(col("delay_days").isNotNull(), col("row_count"))
    table_window = Window.partitionBy("table_name")
    arrived_pct = percentage(
        F.sum(known_delay_count).over(table_window.orderBy("delay_days")),
        F.sum(known_delay_count).over(table_window),
    )
    return histogram.withColumn("arrived_pct", arrived_pct)


def reconcile_provinces(province_days: DataFrame, region_days: DataFrame) -> DataFrame:
    """Return the regions and dates where current province case counts do not sum to the current region count."""
    keys = REGION_DAYS.key
    # ``provinces`` is the number of provinces aggregated into a row, or 0 for a row from the region table.
    provinces = province_days.select(
        *PROVINCE_DAYS.key, *DELIVERY_COLUMNS, "confirmed", lit(1).alias("provinces")
    )
    regions = region_days.select(
        *keys, *DELIVERY_COLUMNS, "confirmed", lit(0).alias("provinces")
    )
    figures = repartition_by_group(
        provinces.unionByName(regions, allowMissingColumns=True),
        keys,
        _aggregate_by_source,
    )

    is_province = col("provinces") > 0
    confirmed = col("confirmed")
    province_total = col("province_confirmed")
    region_total = col("region_confirmed")
    finding = (
        when(col("provinces") == 0, "no_provinces")
        .when(col("region").isNull(), "no_region")
        .when(~province_total.eqNullSafe(region_total), "mismatch")
    )
    return (
        get_current_rows(figures, keys, subkeys=["provinces", "province_state"])
        .groupBy(*prepend_key_hash(keys))
        .agg(
            F.sum("provinces").alias("provinces"),
            F.sum(when(is_province, confirmed)).alias("province_confirmed"),
            # The struct distinguishes a null count from a missing row. It also makes Spark use sort aggregation,
            # which reuses the existing row order, instead of hash aggregation.
            F.max(when(~is_province, struct(confirmed))).alias("region"),
        )
        .withColumn("region_confirmed", col("region.confirmed"))
        .select(
            *keys,
            finding.alias("finding"),
            "provinces",
            province_total,
            region_total,
            (province_total - region_total).alias("difference")
        )
        .dropna(subset="finding")
    )


def _aggregate_by_source(figures: DataFrame) -> DataFrame:
    """Aggregate current rows to at most two per region and date: the province total and the region's own count."""
    keys = REGION_DAYS.key
    sum_columns = ("confirmed", "provinces")
    return (
        get_current_rows(figures, [*PROVINCE_DAYS.key, "provinces"])
        .groupBy(*keys, col("provinces") > 0)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            *keys,
            *sum_columns,
            *(lit(None).alias(name) for name in ("province_state", *DELIVERY_COLUMNS))
        )
    )


def _count_arrival_delays(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # The key includes the report date, so a key's first report is the one with the smallest delay.
    delay = datediff(utc_day(col("loaded_at")), iso_day(col("report_date")))
    delays = df.withColumn("delay_days", delay)
    first_reports = delays.groupBy(*keys).agg(F.min("delay_days").alias("delay_days"))
    return (
        delays.select("delay_days", lit(False).alias("is_key"))
        .union(first_reports.select("delay_days", lit(True)))
        .groupBy("delay_days")
        .agg(
            count_if(~col("is_key")).alias("row_count"),
            count_if("is_key").alias("first_reports"),
        )
    )
