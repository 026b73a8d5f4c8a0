from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, explode, lit, when

from tarn.functions.dates import (
    iso_day,
    iso_instant,
    month_label,
    utc_day,
    year_day_month,
)
from tarn.functions.literals import text_array
from tarn.functions.names import distinct_column_names
from tarn.functions.text_values import (
    convert,
    infer_kinds,
    parse,
    narrowest_type,
    narrowest_type_expr,
)
from tarn.sources.dataset import VIDEOS
from tarn.videos.columns import enrich, standard_categories
from tests.datasets import make_dataframe
from tests.support import to_tuples

CASES = {
    "day": (
        iso_day,
        {
            "2020-02-29": date(2020, 2, 29),
            "2021-02-29": None,
            "2021-3-01": None,
            "2021-03-01\n": None,
            "": None,
        },
    ),
    "trending day": (
        year_day_month,
        {"21.01.02": date(2021, 2, 1), "21.02.13": None, "21-01-02": None},
    ),
    "instant": (
        iso_instant,
        {
            "2020-01-31T23:30:00.25-02:00": datetime(2020, 2, 1, 1, 30, 0, 250_000),
            "2020-01-31T23:59:60Z": None,
            "2020-01-31T23:30:00+0200": None,
        },
    ),
    "month": (
        lambda text: month_label(utc_day(iso_instant(text))),
        {
            "2020-01-31T23:59:59.000Z": "2020-01",
            "2020-01-31T23:30:00-02:00": "2020-02",
            "junk": None,
        },
    ),
    "whole number": (
        lambda text: convert(text, "string", "bigint"),
        {
            "9007199254740993": 9007199254740993,
            "12.0": 12,
            "1e3": 1000,
            "1.5": None,
            "1e30": None,
            "9k": None,
        },
    ),
    "literal": (
        lambda text: text,
        {text: text for text in ["it's", "\\n", "${env:HOME}", "a\\%", '"\n']},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression_on_string_column(spark, case):
    expression, expected = CASES[case]
    text_df = spark.range(1).select(explode(text_array(expected)).alias("text"))
    assert dict(to_tuples(text_df.select("text", expression(col("text"))))) == expected


def test_infers_narrowest_type_spark_can_parse(spark):
    expected = {
        **dict.fromkeys(["+007", "-9223372036854775808", "0" * 30 + "1"], "bigint"),
        **dict.fromkeys(
            ["9223372036854775808", "1.0", ".5", "5.", "-1E+3", "9" * 5000], "double"
        ),
        **dict.fromkeys(["tRUE", "false"], "boolean"),
        **dict.fromkeys(
            [
                " 1",
                "1\n",
                "1d",
                "0x1",
                "1,000",
                "inf",
                "yes",
                ".",
                "١",
                "falſe",
                "-",
                "1e",
            ],
            "string",
        ),
    }
    assert [
        narrowest_type(int(kind)) for kind in infer_kinds(pa.array(list(expected)))
    ] == list(expected.values())

    text_df = spark.range(1).select(explode(text_array(expected)).alias("text"))
    parsable_types = [
        when(parse(col("text"), dtype).isNotNull(), dtype)
        for dtype in ("bigint", "double", "boolean")
    ]
    assert (
        dict(text_df.select("text", coalesce(*parsable_types, lit("string"))).collect())
        == expected
    )


def test_narrowest_type_matches_between_python_and_spark(spark):
    assert dict(
        spark.range(32).select("id", narrowest_type_expr(col("id"))).collect()
    ) == {n: narrowest_type(n) for n in range(32)}


@given(st.lists(st.text("aA01_c", max_size=3), max_size=8))
@settings(database=None)
def test_deduplicates_column_names_and_preserves_valid_ones(header):
    names = distinct_column_names(header)
    lowercased = [name.lower() for name in header]
    assert len({name.lower() for name in names} - {""}) == len(header)
    assert all(
        new == old
        for new, old in zip(names, header)
        if old and lowercased.count(old.lower()) == 1
    )


def test_enrich_adds_category_name_and_engagement_rate(spark):
    columns = ("category_id", "likes", "comment_count", "views")
    rows = [
        (23, 8, 2, 100),
        (34, 1, 0, 2),
        (99, 5, 0, 0),
        (None, 1, None, 10),
        (10, 2**62, 2**62, 2**62),
    ]
    videos_df = make_dataframe(spark, VIDEOS, [dict(zip(columns, row)) for row in rows])
    enriched_df = enrich(videos_df, standard_categories(spark)).orderBy("row_ord")
    assert enriched_df.select("category_name", "engagement_rate").collect() == [
        ("Comedy", 10),
        ("Comedy", 50),
        ("99", None),
        (None, None),
        ("Music", 200),
    ]
