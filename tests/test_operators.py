"""Tests that the distributed operators match their single-task or plain Python equivalents."""

import random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    last,
    lit,
    rank,
    repeat,
    row_number,
    spark_partition_id,
    struct,
)

from tarn.operators import joins
from tarn.operators.box import box_statistics, find_outliers
from tarn.operators.components import find_connected_components
from tarn.operators.groups import repartition_by_group
from tarn.operators.joins import broadcast_if_small, with_group_summary
from tarn.operators.ordered import (
    rank_descending,
    with_row_numbers,
    with_running_totals,
    with_last_non_null,
    with_previous,
)
from tarn.operators.peeling import remove_outliers_iteratively
from tarn.operators.ranking import top_rows
from tests.support import (
    NO_COALESCE_OR_BROADCAST_CONF,
    assert_same_rows,
    physical_plan,
    settings,
)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the keys are null and half the scores are tied."""
    return spark.range(4000, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 37) AS key",
        "if(id % 11 = 0, NULL, hash(id) % 100) AS amount",
        "if(id % 4 < 2, 0, hash(id, 1) % 50) AS score",
    )


def make_grouped_df(spark, values_by_group):
    rows = [
        {"group": group, "value": value}
        for group, values in values_by_group.items()
        for value in values
    ]
    schema = pa.schema({"group": pa.string(), "value": pa.float64()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def reference_box_stats(values):
    q1, median, q3 = map(float, np.quantile(values, [0.25, 0.5, 0.75], method="hazen"))
    return (
        q1,
        median,
        q3,
        [
            value
            for value in values
            if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
        ],
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals(skewed, by):
    result_df = with_running_totals(skewed, by, [desc("id")], {"total": "amount"})
    expected = coalesce(
        F.sum("amount").over(Window.partitionBy(*by).orderBy(desc("id"))), lit(0)
    )
    assert_same_rows(result_df, skewed.withColumn("total", expected))


@pytest.mark.parametrize("by", [["key"], []])
def test_row_numbers(skewed, by):
    expected = row_number().over(Window.partitionBy(*by).orderBy(desc("id")))
    assert_same_rows(
        with_row_numbers(skewed, by, [desc("id")], "n"),
        skewed.withColumn("n", expected),
    )


def test_top_rows_with_fewer_than_k_rows(spark):
    ranked_df = top_rows(spark.range(6, numPartitions=3), [desc("id")], k=20)
    assert ranked_df.collect() == [
        (5 - position, position + 1) for position in range(6)
    ]


def test_previous_row(skewed):
    expected = lag(struct("amount")).over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(
        with_previous(skewed, ["key"], ["id"], ["amount"]),
        skewed.withColumn("previous", expected),
    )


def test_ties_share_a_rank_across_partitions(skewed):
    result_df = rank_descending(skewed, ["key"], "score", spread_by="id")
    expected = rank().over(Window.partitionBy("key").orderBy(desc("score")))
    assert_same_rows(result_df, skewed.withColumn("rank", expected))
    assert largest_partition_share(result_df.filter("key IS NULL")) < 0.6


@pytest.mark.parametrize("limit", [10_000, 10], ids=["broadcast", "shuffled"])
def test_group_summary_spreads_hot_key_across_partitions(skewed, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    result_df = with_group_summary(skewed, ["key"], [F.max("id").alias("last")])
    assert ("SortMergeJoin" in physical_plan(result_df)) == (limit == 10)
    assert_same_rows(
        result_df,
        skewed.withColumn("last", F.max("id").over(Window.partitionBy("key"))),
    )
    assert largest_partition_share(result_df.filter("key IS NULL")) < 0.6


def test_only_hot_keys_are_reduced_before_repartitioning(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key", "id % 7 AS day"
    )
    repartitioned_df = repartition_by_group(
        df, ["key"], lambda hot_df: hot_df.distinct()
    ).withColumn("task", spark_partition_id())
    sizes_df = repartitioned_df.groupBy("key").agg(count("*"), count_distinct("task"))
    assert_same_rows(sizes_df, [(None, 7, 1), *((key, 60, 1) for key in range(1000))])


def test_only_small_tables_are_broadcast(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert "Broadcast" in physical_plan(
        skewed.join(broadcast_if_small(spark.range(10)), "id")
    )
    wide_rows_df = spark.range(2).withColumn("text", repeat(lit("x"), 600))
    assert "Broadcast" not in physical_plan(
        skewed.join(broadcast_if_small(wide_rows_df), "id")
    )


def test_tiny_table_is_broadcast_without_extra_scan(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "is_small", lambda df: pytest.fail("The table was read"))
    assert "Broadcast" in physical_plan(
        skewed.join(broadcast_if_small(spark.range(10)), "id")
    )


def test_large_highly_compressible_table_is_not_broadcast(spark, skewed):
    compressible_df = spark.range(1, numPartitions=1).selectExpr(
        "id", f"repeat(' ', {joins.BROADCAST_BYTES} + int(id)) AS text"
    )
    assert "Broadcast" not in physical_plan(
        skewed.join(broadcast_if_small(compressible_df), "id")
    )


def test_last_non_null_forward_fills_across_all_null_partitions(spark):
    columns = (
        "id",
        "if(id % 2 = 0, NULL, id % 14) AS team",
        "if(id % 701 = 9, id, NULL) AS mark",
    )
    df = spark.range(2000).selectExpr(*columns)
    window = Window.partitionBy("team").orderBy("id")
    expected_df = df.withColumn("latest", last("mark", ignorenulls=True).over(window))
    assert_same_rows(with_last_non_null(df, ["team"], ["id"], col("mark")), expected_df)


def test_box_statistics_and_outliers_match_known_values(spark):
    df = make_grouped_df(
        spark,
        {
            "plain": [*range(1, 9), None],
            "stretched": [*range(1, 8), 100],
            "no values": [None],
        },
    )
    assert_same_rows(
        box_statistics(df, ["group"], "value"),
        [
            ("plain", 8, 2.5, 4.5, 6.5, 1.0, 8.0, 0),
            ("stretched", 8, 2.5, 4.5, 6.5, 1.0, 7.0, 1),
        ],
    )
    assert find_outliers(df, ["group"], "value").collect() == [
        ("stretched", 100, "high")
    ]


def test_box_statistics_are_exact_below_and_above_sketch_capacity(spark):
    rng = np.random.default_rng(3)
    sizes = (
        *range(1, 40),
        404,
        405,
        406,
        2499,
        5001,
        10_002,
        20_003,
        39_999,
        40_001,
        40_002,
    )
    values_by_group = {f"size {n}": rng.normal(size=n).tolist() for n in sizes}
    values_by_group |= {
        None: rng.lognormal(size=300_001).tolist(),
        "ties": rng.integers(0, 4, 60_000).tolist(),
    }
    expected = []
    for group, values in values_by_group.items():
        *quartiles, inliers = reference_box_stats(values)
        whiskers = float(min(inliers)), float(max(inliers))
        expected.append(
            (group, len(values), *quartiles, *whiskers, len(values) - len(inliers))
        )
    assert_same_rows(
        box_statistics(make_grouped_df(spark, values_by_group), ["group"], "value"),
        expected,
    )


def test_outlier_removal_iterates_until_convergence(spark):
    rng = np.random.default_rng(5)
    values_by_group = {
        "both tails": rng.standard_cauchy(3000).tolist(),
        "many steps": [1.5**n for n in range(60)],
        "mostly equal": [1e-7] * 20 + [0.0, 3.0],
        "single": [4.0],
        None: [1.0, 2.0, 2.0, 3.0, 3.0, 50.0],
    }
    expected = []
    for group, values in values_by_group.items():
        remaining, iterations = values, 0
        while len(inliers := reference_box_stats(remaining)[-1]) < len(remaining):
            remaining, iterations = inliers, iterations + 1
        expected.append(
            (
                group,
                iterations,
                len(remaining),
                len(values) - len(remaining),
                min(remaining),
                max(remaining),
                fmean(remaining),
            )
        )
    assert_same_rows(
        remove_outliers_iteratively(
            make_grouped_df(spark, values_by_group), "group", "value"
        ),
        expected,
    )


@pytest.mark.parametrize("limit", [100_000, 10], ids=["broadcast", "shuffled"])
def test_connected_components_of_long_chain_star_and_ring(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    nodes = random.Random(1).sample(range(10_000), 900)
    chain = nodes[:400]
    star = nodes[400:890]
    ring = nodes[890:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(pa.table(list(map(list, zip(*edges))), ["a", "b"]))
    )
    assert_same_rows(
        roots_df,
        [
            (node, min(component))
            for component in (chain, star, ring)
            for node in component
            if node != min(component)
        ],
    )
