import pytest
from pyspark.sql.functions import spark_partition_id

from tarn.llm.crowded_ids import HotKeys
from tarn.operators import joins
from tests.llm.corpus import table
from tests.support import assert_same_rows, physical_plan

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_collapse_and_restore_round_trips_without_partition_skew(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    counts = [
        (1, "a", 30_001),
        (1, "b", 1),
        (None, None, 10_000),
        (None, "a", 2),
        (2, "a", 1),
    ]
    df = table(spark, [row[:2] for row in counts for _ in range(row[2])], SCHEMA)
    hot_keys = HotKeys(df, "doc_id")
    assert_same_rows(hot_keys.collapse(df), counts)

    restored = hot_keys.restore(hot_keys.collapse(df))
    assert_same_rows(restored.groupBy(*restored.columns).count(), counts)
    assert (
        max(
            count
            for _, count in restored.groupBy(spark_partition_id()).count().collect()
        )
        < 20_000
    )


def test_no_shuffle_without_hot_keys(spark):
    df = table(spark, [(1, "a"), (1, "a"), (2, "a"), (None, "b")], SCHEMA)
    hot_keys = HotKeys(df, "doc_id")
    restored = hot_keys.restore(hot_keys.collapse(df))
    assert "Exchange" not in physical_plan(restored)
    assert_same_rows(restored, df)
