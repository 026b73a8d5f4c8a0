"""Helpers for comparing results and temporarily overriding Spark configuration in tests."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.sources.dataset import CATEGORIES, DELIVERIES, REQUESTS, ROW_TABLES

ALL_TABLES = (*ROW_TABLES, CATEGORIES, DELIVERIES, REQUESTS)

# Disable partition coalescing and broadcast joins so small inputs use many tasks and shuffle joins, like large ones.
NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(statement: str, data_dir, tables=ALL_TABLES) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(table.path(data_dir))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return pa.table(connection.sql(statement).arrow())


def to_tuples(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list to tuples, casting timestamp columns to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if not isinstance(result, pa.Table):
        return [tuple(row) for row in result]
    return list(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in result.columns
            )
        )
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    mismatch = next(
        (
            (left, right)
            for left, right in zip(actual, expected)
            if not _rows_close(left, right)
        ),
        None,
    )
    assert mismatch is None
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, statement: str, data_dir, tables=ALL_TABLES):
    actual = df.toArrow()
    expected = run_sql(statement, data_dir, tables)
    assert _normalized_schema(actual) == _normalized_schema(expected)
    assert_same_rows(actual, expected)


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _normalized_schema(table: pa.Table):
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], [
        value for value in row if isinstance(value, float)
    ]


def _rows_close(left, right) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right)
    )
