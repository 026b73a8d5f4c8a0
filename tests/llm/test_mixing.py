import math
import random
from collections import Counter, defaultdict

import pytest

from tarn.llm import jobs
from tarn.llm.mixing import plan_mix, allocate_targets, replicate_documents
from tarn.llm.tables import DOCUMENTS
from tests.datasets import read_rows
from tests.llm.corpus import reference_tokenize, table
from tests.support import assert_same_rows

SIZES_SCHEMA = "doc_id long, source string, size long"


def solve_rates_by_bisection(sizes, target):
    low, high = -50.0, 2.0
    for _ in range(200):
        multiplier = (low + high) / 2
        rates = [math.exp(min(multiplier * size, math.log(3))) for size in sizes]
        low, high = (
            (multiplier, high)
            if sum(rate * size for rate, size in zip(rates, sizes)) < target
            else (low, multiplier)
        )
    return rates


def test_sample_sources_meet_targets_within_tolerance(spark, sample_dir):
    docs = {
        row["doc_id"]: (row["source"], len(reference_tokenize(row["text"])))
        for row in read_rows(DOCUMENTS, sample_dir)
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for source, size in docs.values():
        source_sizes[source] += size
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = {
        source: source_sizes.total() * weight / sum(weights.values())
        for source, weight in weights.items()
    }

    rows = jobs.source_mixing(spark, sample_dir).collect()
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, (source, size) in docs.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        assert (
            row.taken
            in (math.floor(row.rate) * row.size, math.ceil(row.rate) * row.size)
            and row.rate <= 3
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sources = [
        ("a", 10, 5),
        ("b", 100, 2),
        (None, 890, 1),
        ("empty", 0, 5),
        ("unwanted", 0, None),
    ]
    targets_df = allocate_targets(
        table(spark, sources, "source string, source_size long, weight int")
    )
    assert_same_rows(
        targets_df,
        [("a", 30.0), ("b", 300.0), (None, 670.0), ("empty", 0.0), ("unwanted", 0.0)],
    )


def test_rates_solve_dual_problem_and_plan_is_deterministic(spark):
    rng = random.Random(0)
    factors = {
        "tiny share": 0.01,
        "half": 0.5,
        None: 1.7,
        "nearly all": 2.99,
        "too much": 4,
        "alike": 1.25,
    }
    sizes = {
        source: [int(rng.lognormvariate(4, 1.5)) + 1 for _ in range(80)]
        for source in factors
    }
    sizes["half"][0], sizes["alike"] = 2_000_000, [10] * 80
    rows = [
        (rng.getrandbits(40), source, size)
        for source in factors
        for size in sizes[source]
    ]
    rows += [
        (1, "half", 0),
        (2, "half", None),
        (3, "half", -5),
        (4, "no target", 9),
        (None, "no target", 9),
    ]
    targets = {
        source: float(factor * sum(sizes[source])) for source, factor in factors.items()
    } | {"absent": 5.0}

    def collect_plan(input_rows):
        docs_df = table(
            spark,
            [(*row, "mine") for row in input_rows],
            f"{SIZES_SCHEMA}, rate string",
        )
        return plan_mix(
            docs_df, table(spark, targets.items(), "source string, target double")
        ).collect()

    actual = collect_plan(rows)
    rows_by_source = defaultdict(list)
    assert_same_rows(collect_plan(rows[::-1]), actual)
    for row in actual:
        rows_by_source[row.source if row.size else "no target"].append(row)
    assert [row.copies for row in rows_by_source.pop("no target")] == [0] * 5
    assert Counter(row.copies for row in rows_by_source["alike"]) == {1: 60, 2: 20}
    for source, source_rows in rows_by_source.items():
        expected = solve_rates_by_bisection(
            [row.size for row in source_rows], targets[source]
        )
        assert [row.rate for row in source_rows] == pytest.approx(expected, abs=1e-3)
        assert (
            abs(sum((row.copies - row.rate) * row.size for row in source_rows))
            <= max(sizes[source]) / 2
        )


def test_replicates_full_rows_with_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, "a b", "a", 9, 9),
        (2, None, "a", 9, 9),
        *[(None, "w " * 4, None, 9, 9)] * 2,
        (3, "", "b", 9, 9),
    ]
    docs_df = table(
        spark, rows, "doc_id long, text string, source string, copies int, copy int"
    )
    plan_df = jobs.plan_weighted_mix(docs_df)
    assert_same_rows(
        plan_df.select("source", "target").distinct(),
        [("a", 6.0), ("b", 0.0), (None, 4.0)],
    )
    assert_same_rows(
        replicate_documents(docs_df, plan_df),
        [(*rows[0][:4], copy) for copy in (1, 2, 3)] + [(*rows[2][:4], 1)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert jobs.plan_weighted_mix(table(spark, [], DOCUMENTS.schema)).collect() == []
