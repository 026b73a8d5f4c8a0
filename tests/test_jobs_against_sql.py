"""Check that every job with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import re

import pytest

from tarn.operators import groups
from tarn.plans import equivalent_sql
from tarn.plans.catalog import JOBS
from tarn.sources.dataset import ROW_TABLES
from tests.support import (
    NO_COALESCE_OR_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    settings,
)

SQL = equivalent_sql()


@pytest.mark.parametrize("job", SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, job):
    result = JOBS[job](spark, sample_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result)
    )
    assert_matches_sql(result, SQL[job], sample_dir)


@pytest.mark.parametrize("job", SQL)
def test_matches_sql_on_edge_cases_across_partitions(
    spark, awkward_dir, monkeypatch, job
):
    # The dataset is so small that every row must be sampled to detect skewed groups.
    monkeypatch.setattr(groups, "SAMPLED_SHARE", 1.0)
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        assert_matches_sql(JOBS[job](spark, awkward_dir), SQL[job], awkward_dir)


@pytest.mark.parametrize("job", JOBS)
def test_handles_empty_tables(spark, empty_dir, job):
    result = JOBS[job](spark, empty_dir)
    if job in SQL:
        assert_matches_sql(result, SQL[job], empty_dir)
    elif job == "files_to_covid_dashboard":
        assert_matches_sql(result, SQL["covid_dashboard_refresh"], empty_dir)
    elif job == "files_to_row_tables":
        assert_same_rows(
            result, [(table.name, 0, 0, None, None) for table in ROW_TABLES]
        )
    elif job == "approx_profile_from_sample":
        assert {(row.sample_rows, row.null_share) for row in result.collect()} == {
            (0, None)
        }
    else:
        assert result.isEmpty()
