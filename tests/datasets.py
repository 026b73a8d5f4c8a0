"""Builders for small synthetic test datasets. Much of the data is intentionally invalid."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tarn.sources.dataset import CATEGORIES, DELIVERIES, REQUESTS, ROW_TABLES, Table
from tarn.videos.columns import CATEGORY_NAMES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
BASE_TIMESTAMP = datetime(2021, 4, 1, tzinfo=timezone.utc)


def timestamp_at_hour(offset_hours: float) -> datetime:
    """Return the timestamp ``offset_hours`` after 2021-04-01 00:00 UTC."""
    return BASE_TIMESTAMP + timedelta(hours=offset_hours)


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. ``row_ord`` defaults to the list index, and omitted columns with no default are null."""
    defaults = {"loaded_at": BASE_TIMESTAMP, "country": "US"}
    filled = [
        {"row_ord": position, **defaults, **row} for position, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        filled,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]),
    )


def make_dataframe(spark, table: Table, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table, rows))


def read_rows(table: Table, data_dir) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def write_dataset(data_dir: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    """Write all tables as Parquet. Categories default to the standard lookup; other omitted tables are empty."""
    categories = [
        {"category_id": key, "category_name": name}
        for key, name in CATEGORY_NAMES.items()
    ]
    rows_by_table = {CATEGORIES: categories, **rows_by_table}
    for table in (*ROW_TABLES, CATEGORIES, DELIVERIES, REQUESTS):
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])), table.path(data_dir)
        )
    return str(data_dir)


def generate_edge_case_rows(
    row_count: int = 900, seed: int = 7
) -> dict[Table, list[dict]]:
    """Generate skewed, low-cardinality rows with ties, duplicates, nulls, near-identical names and invalid dates."""
    rng = random.Random(seed)
    days = [date(2021, 3, 10) + timedelta(days=n) for n in range(40)]
    names = [
        "Oslin",
        "oslin",
        " Oslin",
        "Café",
        "Café",
        "\U0001f3ac",
        "～",
        "World",
        "",
        None,
    ]
    counts = [0, -1, 1, 2, 5, 20, 100, 1000, 1001, 5000, 3_000_000_000, None]
    pools = {
        "loaded_at": [
            timestamp_at_hour(n) for n in (0, -0.5, -300, -24, 12, 24, 720, 800)
        ],
        "country": ["US", "DE", "JP", "IN"],
        "video_id": [
            "hot",
            "#NAME?",
            "#name?",
            "",
            None,
            *(f"v{n}" for n in range(60)),
        ],
        "trending_date": [day.strftime("%y.%d.%m") for day in days[:14]]
        + ["21.30.02", "21.1.3", "21.10.03\n", None],
        "report_date": [day.isoformat() for day in days]
        + ["2021-02-30", "2021-3-1", "2021-03-11 ", "", None],
        "publish_time": [
            "2021-02-28T23:30:00-02:00",
            "2021-03-01T00:30:00.123456+05:30",
            "2021-03-12T11:59:59Z",
            "1969-12-31T23:59:59.5Z",
            "2021-03-01T00:00:00.1234567Z",
            "2021-02-29T00:00:00Z",
            "2021-03-01T24:00:00Z",
            "2021-03-01 00:00:00Z",
            "2021-03-01T00:00:00",
            None,
        ],
        "category_id": [23, 34, 10, 99, 100, None],
        "tags": ['a|"b"| "a" ||c', "[none]", '"[none]"|B', "b| b", "", None],
        "string": names,
        "bigint": counts,
        "double": [0.0, -0.0, 1.5, float("nan"), None],
        "boolean": [True, False, None],
    }

    def sample_skewed(pool: list):
        return pool[0] if rng.random() < 1 / 3 else rng.choice(pool)

    def generate_rows(table: Table) -> list[dict]:
        rows = []
        for row_ord in rng.sample(range(-50, 10 * row_count), row_count):
            row = {
                name: sample_skewed(pools.get(name) or pools[dtype])
                for name, dtype in table.types.items()
            }
            if rows and rng.random() < 0.2:
                row = {**rng.choice(rows), "loaded_at": row["loaded_at"]}
            rows.append({**row, "row_ord": row_ord})
        return rows

    deliveries = [
        {
            "file_id": file_id,
            "arrived_at": timestamp_at_hour(24 * rng.randrange(25))
            + timedelta(microseconds=rng.choice([0, 0, 1])),
            "folder": sample_skewed(["corona", "youtube", "corona/old"]),
            "file_name": sample_skewed(["a.csv", "A.csv", "a.CSV"]),
            "file_bytes": sample_skewed([b"x\n1\n", b"x\r\n1\r\n", b""]),
        }
        for file_id in rng.sample(range(1000), 150)
    ]
    return {
        DELIVERIES: deliveries,
        **{table: generate_rows(table) for table in ROW_TABLES},
    }
