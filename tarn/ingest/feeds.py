"""Definitions of the two source feeds, and the rules for validating their files and routing them to keyed tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    lower,
    min_by,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tarn.functions.literals import text_array
from tarn.functions.names import is_valid_table_name
from tarn.sources.csv_files import CsvFiles
from tarn.sources.dataset import VIDEO_FILE_COLUMNS

DELIVERY_ORDER = ("arrived_at", "file_id")
_SUFFIX = ".csv"


@dataclass(frozen=True)
class Feed:
    """A landing folder in which each CSV file is loaded into a table named after it.

    Tables are deduplicated on a key given as header names; an empty key disables deduplication. Key columns
    and ``text_columns`` are stored as strings even if they look numeric, because the ID ``007`` is not ``7``. With
    ``declared_types``, files must have exactly those columns and values of the wrong type are stored as null.
    """

    folder: str
    default_key: tuple[str, ...]
    keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    table_prefix: str = ""
    latin1_fallback: bool = False
    text_columns: frozenset[str] = frozenset()
    declared_types: Mapping[str, str] | None = None

    def key_of(self, table: str) -> tuple[str, ...]:
        return self.keys.get(table, self.default_key)


# Key columns of each epidemic table, by header name.
EPIDEMIC_FEED = Feed(
    folder="corona",
    default_key=("Date", "Country/Region"),
    keys={
        "country_wise_latest": ("Country/Region",),
        "covid_19_clean_complete": ("Date", "Country/Region", "Province/State"),
        "day_wise": ("Date",),
        "usa_county_wise": ("County", "State", "Date"),
        "worldometer_data": ("Country/Region",),
    },
    text_columns=frozenset(
        {"Date", "Country/Region", "Province/State", "County", "State"}
    ),
)
VIDEO_FEED = Feed(
    folder="youtube",
    default_key=("video_id",),
    table_prefix="youtube_",
    latin1_fallback=True,
    text_columns=frozenset(
        name for name, data_type in VIDEO_FILE_COLUMNS.items() if data_type == "string"
    ),
)
FEEDS = (EPIDEMIC_FEED, VIDEO_FEED)

# The countries for which trending files are delivered.
COUNTRIES = ("CA", "DE", "FR", "GB", "IN", "JP", "KR", "MX", "RU", "US")


def country_table(country: str) -> str:
    """Return the target table name for a country's video files."""
    return f"{VIDEO_FEED.table_prefix}{country.lower()}videos"


def is_source_file(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Return whether a delivery is directly under a feed's folder and has a lowercase ``.csv`` extension."""
    return col("folder").isin([feed.folder for feed in feeds]) & col(
        "file_name"
    ).endswith(_SUFFIX)


def target_table_name(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Return a delivery's target table name, without validating it, or null if it is not a source file."""
    prefix = coalesce(
        *(when(col("folder") == feed.folder, feed.table_prefix) for feed in feeds)
    )
    return when(
        is_source_file(feeds),
        concat(prefix, lower(replace("file_name", lit(_SUFFIX), lit("")))),
    )


def source_files(
    deliveries_df: DataFrame, feeds: Sequence[Feed] = FEEDS, **options
) -> CsvFiles:
    """Return the source files, each with its target ``table_name``. ``options`` are passed to ``CsvFiles``."""
    return delivered_files(
        deliveries_df.filter(is_source_file(feeds)), feeds, **options
    )


def delivered_files(
    deliveries_df: DataFrame, feeds: Sequence[Feed] = FEEDS, **options
) -> CsvFiles:
    """Return all deliveries. Non-source files have a null ``table_name`` and are measured but not parsed."""
    routed_df = deliveries_df.withColumn("table_name", target_table_name(feeds))
    latin1_fallback = col("folder").isin(
        [feed.folder for feed in feeds if feed.latin1_fallback]
    )
    return CsvFiles(routed_df, latin1_fallback, skip=isnull("table_name"), **options)


def with_status(files_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate each file independently, given the summaries or parts of ``source_files``.

    Adds ``key``, the table's key column names, and ``status``: ``bad_name``, the error in ``damage``, ``bad_header``
    for a duplicate column name or a missing key column, or ``ok`` for a valid file.
    """
    table, key_cases = col("table_name"), []
    for feed in feeds:
        in_feed = col("folder") == feed.folder
        key_cases += [
            when(in_feed & (table == name), text_array(key))
            for name, key in feed.keys.items()
        ]
        key_cases.append(when(in_feed, text_array(feed.default_key)))
    bad_header = expr(
        "size(array_except(key, header)) > 0 OR size(array_distinct(header)) < size(header)"
    )
    status = coalesce(
        when(~is_valid_table_name(table), "bad_name"),
        "damage",
        when(bad_header, "bad_header"),
        lit("ok"),
    )
    return files_df.withColumn("key", coalesce(*key_cases)).withColumn("status", status)


def filter_valid_files(files_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Apply ``with_status`` and keep only the rows from valid files."""
    return with_status(files_df, feeds).filter(col("status") == "ok")


def positions_in_header(names: Column | str) -> Column:
    """Map an array of names to their zero-based indices in ``header``, using -1 for missing names."""
    return transform(names, lambda name: array_position("header", name).cast("int") - 1)


def has_header(names: Iterable[str]) -> Column:
    """Return whether ``header`` contains exactly these names, in any order."""
    return sort_array("header") == sort_array(text_array(names))


def get_baseline_headers(valid_files_df: DataFrame) -> DataFrame:
    """Return the header and ID of each table's earliest valid file as ``baseline`` and ``baseline_file_id``."""
    first_file = min_by(struct("header", "file_id"), struct(*DELIVERY_ORDER))
    return valid_files_df.groupBy("table_name").agg(
        first_file["header"].alias("baseline"),
        first_file["file_id"].alias("baseline_file_id"),
    )
