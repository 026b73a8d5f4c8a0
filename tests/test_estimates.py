"""Tests that sketch-based and sample-based estimates stay within their error bounds."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_format, lit, nullif, when

from tarn.operators.profile import profile_table, sample_from_files, uniform_sample
from tarn.plans import quality
from tarn.sources.dataset import ROW_TABLES, VIDEOS
from tarn.videos import estimates
from tarn.videos.columns import engagement_rate, trending_day
from tests.datasets import read_rows
from tests.support import assert_same_rows


@pytest.fixture(params=["awkward", "large"])
def videos(request, spark, awkward_dir):
    if request.param == "awkward":
        return VIDEOS.read(spark, awkward_dir)
    return spark.range(200_000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 'DE', 'US') AS country",
        "string(id div 2) AS video_id",
        "if(id < 9000, '21.01.02', '21.01.03') AS trending_date",
        "string(floor(1 / pow((pmod(hash(id), 99991) + 1) / 99991, 3))) AS channel_title",
        "id + 1 AS views",
        "pmod(hash(id, 1), 1000) AS likes",
        "0 AS comment_count",
    )


def is_missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def test_approx_quartiles_are_within_rank_tolerance(videos):
    rate_rows = (
        videos.select("country", engagement_rate().alias("rate"))
        .dropna()
        .toArrow()
        .to_pylist()
    )
    boxplot_stats = estimates.engagement_distribution(videos).collect()
    assert {stats.country for stats in boxplot_stats} == {
        None,
        *(row["country"] for row in rate_rows),
    }
    for stats in boxplot_stats:
        rates = sorted(
            row["rate"] for row in rate_rows if stats.country in (None, row["country"])
        )
        tolerance = 0.001 * len(rates) + 1
        for quantile, value in (
            (0.25, stats.q1),
            (0.5, stats.median),
            (0.75, stats.q3),
        ):
            assert value in rates
            assert (
                bisect_left(rates, value) + 1 - tolerance
                <= quantile * len(rates)
                <= bisect_right(rates, value) + tolerance
            )
        iqr_margin = 1.5 * (stats.q3 - stats.q1)
        inliers = rates[
            bisect_left(rates, stats.q1 - iqr_margin) : bisect_right(
                rates, stats.q3 + iqr_margin
            )
        ]
        assert (stats.n, stats.lower_whisker, stats.upper_whisker) == (
            len(rates),
            inliers[0],
            inliers[-1],
        )
        assert stats.outlier_count == len(rates) - len(inliers)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(videos):
    exact_df = (
        videos.withColumn("month", date_format(trending_day(), "yyyy-MM"))
        .dropna(subset="month")
        .cube("country", "month")
        .agg(
            F.count("*"),
            count_distinct(nullif("video_id", lit("#NAME?"))),
            count_distinct("channel_title"),
        )
    )
    expected = {row[:2]: row[2:] for row in exact_df.collect()}
    estimated = {
        row[:2]: row[2:] for row in estimates.distinct_videos(videos).collect()
    }
    assert estimated.keys() == expected.keys()
    for group, (row_count, *distinct_counts) in expected.items():
        assert estimated[group][0] == row_count
        assert estimated[group][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)

    doubled_df = estimates.distinct_videos(videos.union(videos).repartition(3))
    assert_same_rows(
        doubled_df.drop("row_count"),
        [(*group, *counts[1:]) for group, counts in estimated.items()],
    )


def test_frequent_channels_match_exact_counts(videos):
    counts = Counter(videos.select("channel_title").dropna().toArrow()[0].to_pylist())
    expected = [
        (title, count, counts.total())
        for title, count in counts.items()
        if count * 200 >= counts.total()
    ]
    assert_same_rows(estimates.frequent_channels(videos), expected)


def test_sample_has_requested_size_and_is_uniform_and_partition_independent(spark):
    df = spark.range(300_000).withColumn("late", when(col("id") >= 100_000, 1))
    sample_df = uniform_sample(df, 10_000, "id")
    assert_same_rows(sample_df, uniform_sample(df.repartition(3), 10_000, "id"))
    column_profile = (
        profile_table(sample_df.distinct()).filter("column_name = 'late'").first()
    )
    assert column_profile.row_count == 10_000
    assert column_profile.null_count / column_profile.row_count == pytest.approx(
        1 / 3, abs=0.025
    )


def test_sample_from_files_reads_only_files_with_sampled_rows(spark, tmp_path):
    folder = tmp_path / "100% of the rows"
    spark.range(4000, numPartitions=20).withColumn("text", lit("x")).write.parquet(
        str(folder)
    )
    df = spark.read.parquet(str(folder))
    sampled_rows = uniform_sample(
        df.select("*", "_metadata.file_name"), 5, "id"
    ).collect()
    sample_df = sample_from_files(df, 5, "id")

    # Corrupt the files with no sampled rows so that reading any of them fails the test.
    for path in folder.glob("part-*"):
        if path.name not in {row.file_name for row in sampled_rows}:
            path.write_bytes(b"not Parquet")
    assert_same_rows(sample_df, [row[:2] for row in sampled_rows])


def test_profile_respects_sample_rows_limit(spark):
    assert profile_table(spark.range(100), sample_rows=5).collect() == [
        ("id", 1, "bigint", 5, 0)
    ]


def test_sampled_profile_is_exact_for_small_tables(spark, awkward_dir):
    expected = []
    for table in ROW_TABLES:
        rows = read_rows(table, awkward_dir)
        expected += [
            (table.name, name, len(rows), fmean(is_missing(row[name]) for row in rows))
            for name in rows[0]
        ]
    assert_same_rows(quality.approx_profile_from_sample(spark, awkward_dir), expected)


def test_previews_show_first_rows_untruncated(spark, awkward_dir):
    previews = {
        (row.table_name, row.row_ord): row
        for row in quality.preview_tables(spark, awkward_dir).collect()
    }
    assert len(previews) == 5 * len(ROW_TABLES)
    for table in ROW_TABLES:
        for row in sorted(
            read_rows(table, awkward_dir), key=lambda row: row["row_ord"]
        )[:5]:
            preview = previews[table.name, row["row_ord"]]
            assert preview.null_fields == sum(map(is_missing, row.values()))
            expected = {
                name: value
                for name, value in row.items()
                if value is None or isinstance(value, (str, int))
            }
            assert expected.items() <= json.loads(preview.row_json).items()
