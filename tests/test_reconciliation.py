"""Tests for province-to-region reconciliation. All rows are synthetic, and many are deliberate edge cases."""

import pytest

from tarn.operators import groups
from tarn.quality.epidemic import reconcile_provinces
from tarn.sources.dataset import PROVINCE_DAYS, REGION_DAYS
from tests.datasets import make_dataframe, timestamp_at_hour
from tests.support import NO_COALESCE_OR_BROADCAST_CONF, assert_same_rows, settings

# Fields: report date, region, province, load hour, confirmed cases.
PROVINCES = [
    ("d", "adds up", None, 0, 1),
    ("d", "adds up", "", 0, 2),
    ("d", "revised", "p", 0, 100),
    ("d", "revised", "p", 1, 5),
    ("d", "revised", "p", 1, 200),
    ("d", "revised", None, 0, 1),
    ("d", "both null", "p", 0, None),
    ("d", "null region figure", "p", 0, 4),
    ("d", "revised to null", "p", 0, 4),
    ("d", "revised to null", "p", 1, None),
    ("d", None, None, 0, 7),
    (None, None, None, 0, 2),
    (None, None, "p", 0, None),
]
REGIONS = [
    ("d", "adds up", None, 0, 3),
    ("d", "revised", None, 0, 6),
    ("d", "revised", None, 1, 8),
    ("d", "revised", None, 1, 6),
    ("d", "both null", None, 0, None),
    ("d", "null region figure", None, 0, None),
    ("d", "revised to null", None, 0, 4),
    (None, "d", None, 0, None),
    (None, None, None, 0, -1),
]
EXPECTED_DISCREPANCIES = [
    ("d", "revised", "mismatch", 2, 6, 8, -2),
    ("d", "null region figure", "mismatch", 1, 4, None, None),
    ("d", "revised to null", "mismatch", 1, None, 4, None),
    ("d", None, "no_region", 1, 7, None, None),
    (None, "d", "no_provinces", 0, None, None, None),
    (None, None, "mismatch", 2, 2, -1, 3),
]


@pytest.fixture(autouse=True, params=[1_000, 1], ids=["none hot", "all hot"])
def hot_or_not(request, spark, monkeypatch):
    monkeypatch.setattr(groups, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(groups, "_MIN_SAMPLED_ROWS", request.param)
    with settings(
        spark, {**NO_COALESCE_OR_BROADCAST_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        yield


def run_reconciliation(spark, provinces, regions, copies=1):
    def make_input_df(table, rows):
        records = [
            dict(
                report_date=day,
                country_region=region,
                province_state=province,
                loaded_at=timestamp_at_hour(hour),
                confirmed=n,
            )
            for day, region, province, hour, n in rows
        ]
        return make_dataframe(
            spark,
            table,
            [{**row, "row_ord": position} for position, row in enumerate(records)]
            * copies,
        )

    return reconcile_provinces(
        make_input_df(PROVINCE_DAYS, provinces), make_input_df(REGION_DAYS, regions)
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_compares_latest_records_with_null_safe_keys(spark, copies):
    assert_same_rows(
        run_reconciliation(spark, PROVINCES, REGIONS, copies), EXPECTED_DISCREPANCIES
    )


def test_either_table_may_be_empty(spark):
    assert_same_rows(
        run_reconciliation(spark, PROVINCES[:2], []),
        [("d", "adds up", "no_region", 2, 3, None, None)],
    )
    assert_same_rows(
        run_reconciliation(spark, [], REGIONS[:1]),
        [("d", "adds up", "no_provinces", 0, None, 3, None)],
    )
    assert run_reconciliation(spark, [], []).isEmpty()
