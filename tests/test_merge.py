import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.epidemic.series import COUNTY
from tarn.ingest import row_batches
from tarn.ingest.row_batches import BatchedLoad, upsert_table
from tarn.operators import groups, joins
from tarn.operators.merge import (
    ColumnMismatchError,
    distinct_union,
    positional_merge,
    upsert,
    upsert_outcomes,
)
from tarn.sources.dataset import COUNTY_DAYS, WORLD_DAYS
from tests.datasets import make_dataframe, timestamp_at_hour
from tests.storage import list_active_folders, reopen_with_empty_catalog, superseded
from tests.support import assert_same_rows

STORED = [("a", 1), ("b", 2), ("b", 3), (None, 4)]
INCOMING = [("a", 10), ("a", 11), ("c", 12), (None, 13)]
KEY = "Country/Region v1.0"


def make_merge_input(spark, pairs):
    schema = pa.schema({"row_ord": pa.int64(), KEY: pa.string(), "value": pa.int64()})
    rows = [
        {"row_ord": position, KEY: key, "value": value}
        for position, (key, value) in enumerate(pairs)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


@pytest.mark.parametrize(
    ("prefer", "expected"),
    [
        ("incoming", [("a", 10), ("b", 2), ("c", 12), (None, 13)]),
        ("existing", [("a", 1), ("b", 2), ("c", 12), (None, 4)]),
    ],
)
def test_upsert_table_is_idempotent(spark, lake, prefer, expected):
    upsert_table(lake, "merged", make_merge_input(spark, STORED), [KEY], prefer)
    for _ in range(2):
        upsert_table(lake, "merged", make_merge_input(spark, INCOMING), [KEY], prefer)
        assert_same_rows(lake.read("merged").drop("row_ord"), expected)


pairs_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "A", "", None]), st.none() | st.integers(0, 3)),
    max_size=8,
)


@given(stored=pairs_strategy, incoming=pairs_strategy, partitions=st.integers(1, 4))
@settings(max_examples=15, deadline=None, database=None)
def test_upsert_keeps_first_incoming_row_per_key_regardless_of_partitioning(
    spark, stored, incoming, partitions
):
    merged_df = upsert(
        make_merge_input(spark, stored),
        make_merge_input(spark, incoming).repartition(partitions),
        [KEY],
        "row_ord",
    )
    assert_same_rows(
        merged_df.drop("row_ord"), dict(reversed(incoming + stored)).items()
    )


@pytest.mark.parametrize("prefer", ["incoming", "existing"])
@pytest.mark.parametrize("sampled", [0.0, 1.0], ids=["no hot series", "hot series"])
def test_upsert_by_series_matches_plain_upsert(
    spark, awkward_dir, monkeypatch, prefer, sampled
):
    monkeypatch.setattr(groups, "SAMPLED_SHARE", sampled)
    df = COUNTY_DAYS.read(spark, awkward_dir).selectExpr(
        "*", f"map('n', row_ord) AS `{KEY}`"
    )
    df = df.union(df.filter("row_ord % 3 = 0"))
    stored_df = df.filter("row_ord % 2 = 0")
    batch_df = df.filter("row_ord % 2 != 0")
    empty_df = df.limit(0)
    for inputs in (
        (stored_df, batch_df),
        (empty_df, batch_df),
        (stored_df, empty_df),
        (empty_df, empty_df),
    ):
        results = (
            upsert_outcomes(*inputs, COUNTY_DAYS.key, "row_ord", prefer, series)
            for series in (COUNTY, ())
        )
        assert_same_rows(
            *(result.selectExpr("to_json(struct(*))") for result in results)
        )


def test_positional_merge_can_leave_duplicate_keys(spark):
    merged_df = positional_merge(
        make_merge_input(spark, STORED),
        make_merge_input(spark, INCOMING),
        [KEY],
        "row_ord",
    )
    assert_same_rows(
        merged_df.drop("row_ord"), [*STORED, ("a", 10), ("c", 12), (None, 13)]
    )


def test_upsert_aligns_columns_by_name_and_widens_types(spark):
    stored_df = spark.sql("SELECT 'a' AS k, 0 AS n, 1 AS x, 1L AS y, 1L AS z")
    merged_df = upsert(
        stored_df,
        spark.sql("SELECT 'about 2' AS z, 2.5D AS y, 2L AS x, 0 AS n, 'b' AS k"),
        ["k"],
        "n",
    )
    assert merged_df.dtypes[2:] == [("x", "bigint"), ("y", "double"), ("z", "string")]
    assert_same_rows(merged_df, [("a", 0, 1, 1.0, "1"), ("b", 0, 2, 2.5, "about 2")])
    with pytest.raises(ColumnMismatchError, match="'z'"):
        upsert(stored_df, stored_df.drop("z"), ["k"], "n")


def test_distinct_union_removes_only_exact_duplicates(spark):
    near_duplicates = "(1, 'a', NULL), (2, NULL, 'a'), (3, 'a', ''), (4, 'a,1:b', 'c'), (5, 'a', 'b,1:c'), (6, 'a', NULL)"
    df = spark.sql(f"SELECT * FROM VALUES {near_duplicates} AS t(n, x, y)")
    assert sorted(distinct_union(df, df.limit(0), "n", keep=["n"]).collect()) == [
        (n, 2 if n == 1 else 1, 0) for n in range(1, 6)
    ]


@pytest.mark.parametrize("limit", [10_000, 10], ids=["broadcast", "shuffled"])
def test_upsert_table_writes_only_incoming_keys_unless_column_type_widens(
    spark, lake, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    upsert_table(lake, "merged", make_merge_input(spark, STORED), [KEY])
    files_before = set(lake.read("merged").inputFiles())

    def assert_prefiltered_and_upsert(stored_df, *args):
        assert stored_df.count() == 1
        return upsert_outcomes(stored_df, *args)

    with monkeypatch.context() as patch:
        patch.setattr(row_batches, "upsert_outcomes", assert_prefiltered_and_upsert)
        report = upsert_table(
            lake,
            "merged",
            make_merge_input(spark, [(None, 7), (None, 8), ("c", 9)]),
            [KEY],
        ).drop("row_ord")
    unchanged_rows = [("a", 1, "kept", 0), ("b", 2, "kept", 0)]
    assert_same_rows(
        report, [*unchanged_rows, (None, 7, "updated", 1), ("c", 9, "inserted", 0)]
    )
    assert files_before < set(lake.read("merged").inputFiles())
    assert lake.read_stored("merged").count() == 3 + 2

    upsert_table(
        lake,
        "merged",
        make_merge_input(spark, [("a", 3)]).selectExpr(
            "row_ord", f"`{KEY}`", "value / 2 AS value"
        ),
        [KEY],
    )
    assert_same_rows(
        lake.read("merged").drop("row_ord"),
        [("a", 1.5), ("b", 2.0), (None, 7.0), ("c", 9.0)],
    )


def test_batched_load_resumes_from_files_with_empty_catalog(
    spark, lake, tmp_path, monkeypatch
):
    df = make_dataframe(
        spark,
        WORLD_DAYS,
        [
            {"report_date": f"d{n % 2}", "loaded_at": timestamp_at_hour(n)}
            for n in range(3)
        ],
    )
    boundaries = [timestamp_at_hour(1), timestamp_at_hour(2)]
    interrupted_load = BatchedLoad(lake, "days", df, WORLD_DAYS.key, boundaries)
    interrupted_load.stage(0)
    lake.publish("days")
    interrupted_load.stage(1)

    original_stage, staged = BatchedLoad.stage, []
    monkeypatch.setattr(
        BatchedLoad,
        "stage",
        lambda load, batch_no: (
            staged.append(batch_no),
            original_stage(load, batch_no),
        ),
    )
    reopened = reopen_with_empty_catalog(lake, tmp_path)
    result = BatchedLoad(reopened, "days", df, WORLD_DAYS.key, boundaries).run()
    assert staged == [1, 2]
    assert_same_rows(result.select("report_date", "row_ord"), [("d0", 2), ("d1", 1)])
    assert list_active_folders(reopened) == ["days"]
    # The interrupted run's versions are retained: the unpublished one and the published one that was replaced.
    assert superseded(reopened) == ["1staged_days", "1retired_days"]
