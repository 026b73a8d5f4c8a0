"""Parse the category lists delivered alongside the video files, one JSON file per country.

The dashboard takes category names from a static lookup table. These files show where that lookup is out of date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    is_valid_utf8,
    isnotnull,
    isnull,
    max_by,
    posexplode_outer,
    struct,
    substring,
    try_parse_json,
    when,
)

from tarn.functions.text_values import parse
from tarn.ingest.feeds import DELIVERY_ORDER, VIDEO_FEED
from tarn.sources.csv_blocks import strip_byte_order_mark
from tarn.videos.columns import with_lookup_category

_FILE_NAME_PATTERN = r"\A[A-Z]{2}_category_id\.json\z"
# A file contains either a flat categories array or an items array in the platform's API format.
_CATEGORY_JSON_SCHEMA = "categories array<struct<id string, title string>>, items array<struct<id string, snippet struct<title string>>>"
_ENTRIES_EXPR = "nvl(listing.categories, transform(listing.items, item -> struct(item.id, item.snippet.title AS title)))"


def delivered_categories(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivered name for each country and category id, and when it was first and last listed.

    If a file repeats an id, the first entry is used. Entries without an integer id or without a name are dropped.
    A file with no parseable category list produces one row with its ``unreadable_file_id`` and a null category.
    """
    files = deliveries.filter(
        (col("folder") == VIDEO_FEED.folder)
        & col("file_name").rlike(_FILE_NAME_PATTERN)
    )
    text = strip_byte_order_mark(col("file_bytes")).cast("string")
    # Validate first, because from_json would return partial results for a truncated file.
    is_valid_json = is_valid_utf8(text) & try_parse_json(text).isNotNull()
    entries = (
        files.withColumn(
            "listing", from_json(when(is_valid_json, text), _CATEGORY_JSON_SCHEMA)
        )
        .selectExpr("file_name", *DELIVERY_ORDER, f"{_ENTRIES_EXPR} AS entries")
        .withColumn("unreadable_file_id", when(isnull("entries"), col("file_id")))
        .select("*", posexplode_outer("entries").alias("position", "entry"))
        .withColumns(
            {
                "category_id": parse(col("entry.id"), "bigint"),
                "name": col("entry.title"),
            }
        )
        .filter(
            "category_id IS NOT NULL AND name IS NOT NULL OR unreadable_file_id IS NOT NULL"
        )
    )
    return entries.groupBy(
        substring("file_name", 1, 2).alias("country"),
        "category_id",
        "unreadable_file_id",
    ).agg(
        max_by("name", struct(*DELIVERY_ORDER, -col("position"))).alias(
            "category_name"
        ),
        F.min("arrived_at").alias("first_listed"),
        F.max("arrived_at").alias("last_listed"),
    )


def compare_with_lookup(deliveries: DataFrame, categories: DataFrame) -> DataFrame:
    """Compare ``delivered_categories`` with the lookup table and report the result in ``finding``.

    Values are ``agrees`` (names match), ``differs`` (name mismatch), ``lacks`` (id missing from the lookup) and
    ``unreadable`` (the file has no parseable category list).
    """
    lookup_name = col("known_category")
    finding = (
        when(isnotnull("unreadable_file_id"), "unreadable")
        .when(lookup_name.isNull(), "lacks")
        .when(lookup_name == col("category_name"), "agrees")
        .otherwise("differs")
        .alias("finding")
    )
    return with_lookup_category(delivered_categories(deliveries), categories).select(
        "country",
        "category_id",
        "category_name",
        "first_listed",
        "last_listed",
        finding,
        "unreadable_file_id",
    )
