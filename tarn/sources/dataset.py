"""Table definitions for a dataset directory. Each is stored as ``<name>.parquet`` (a single file or a directory).

Row tables hold parsed rows as delivered, before any merge: ``row_ord`` is unique and orders the rows
within a load, ``loaded_at`` identifies the load, and the logical key is not enforced.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarn.sources.filesystem import escape_glob_path

DELIVERY_COLUMNS = ("row_ord", "loaded_at")
MICRO_BATCH_BYTES = 256 * 1024**3
# By default, a file stream ignores new files last modified more than a week before the latest file it has seen.
FILES_OF_ANY_AGE = {"maxFileAge": "100000d"}

# Source CSV header for each epidemic column. Video files use the column names as headers.
CSV_HEADER_BY_COLUMN = {
    "report_date": "Date",
    "country_region": "Country/Region",
    "province_state": "Province/State",
    "county": "County",
    "state_name": "State",
    "continent": "Continent",
    "who_region": "WHO Region",
    "lat": "Lat",
    "lon": "Long",
    "confirmed": "Confirmed",
    "deaths": "Deaths",
    "recovered": "Recovered",
    "active": "Active",
    "new_cases": "New cases",
    "new_deaths": "New deaths",
    "new_recovered": "New recovered",
    "population": "Population",
    "total_cases": "TotalCases",
    "total_deaths": "TotalDeaths",
    "total_recovered": "TotalRecovered",
    "active_cases": "ActiveCases",
    "total_tests": "TotalTests",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Table:
    name: str
    key: tuple[str, ...]
    schema: str

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(", "))

    @property
    def file_columns(self) -> dict[str, tuple[str, str]]:
        """The CSV header and data type of each column, excluding those derived from the file name or load metadata."""
        derived_cols = (*DELIVERY_COLUMNS, "country")
        return {
            name: (CSV_HEADER_BY_COLUMN.get(name, name), data_type)
            for name, data_type in self.types.items()
            if name not in derived_cols
        }

    def path(self, data_dir: str) -> str:
        return table_path(data_dir, self.name)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema, avoiding schema inference."""
        return spark.read.schema(self.schema).parquet(
            escape_glob_path(self.path(data_dir))
        )

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with an inferred schema, for jobs that retain, compare or profile entire rows."""
        return spark.read.parquet(escape_glob_path(self.path(data_dir)))

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = MICRO_BATCH_BYTES
    ) -> DataFrame:
        """Stream the table with its declared schema, reading up to ``batch_bytes`` of new files per micro-batch."""
        # A file stream rejects a single-file path, but accepts a glob pattern that matches it.
        pattern = (
            escape_glob_path(self.path(data_dir)).removesuffix("parquet") + "{parquet}"
        )
        reader = spark.readStream.schema(self.schema).options(
            maxBytesPerTrigger=batch_bytes, **FILES_OF_ANY_AGE
        )
        return reader.parquet(pattern)


def _row_table(name: str, key: tuple[str, ...], schema: str) -> Table:
    return Table(name, key, f"row_ord bigint, loaded_at timestamp, {schema}")


_TOTAL_COUNTS_SCHEMA = (
    "confirmed bigint, deaths bigint, recovered bigint, active bigint"
)
_NEW_COUNTS_SCHEMA = "new_cases bigint, new_deaths bigint, new_recovered bigint"

# The columns of a trending-video file, in file order.
VIDEO_FILE_COLUMNS = {
    "video_id": "string",
    "trending_date": "string",
    "title": "string",
    "channel_title": "string",
    "category_id": "bigint",
    "publish_time": "string",
    "tags": "string",
    "views": "bigint",
    "likes": "bigint",
    "dislikes": "bigint",
    "comment_count": "bigint",
    "thumbnail_link": "string",
    "comments_disabled": "boolean",
    "ratings_disabled": "boolean",
    "description": "string",
}

VIDEOS = _row_table(
    "trending_videos",
    ("country", "video_id"),
    "country string, "
    + ", ".join(
        f"{name} {data_type}" for name, data_type in VIDEO_FILE_COLUMNS.items()
    ),
)
REGION_TOTALS = _row_table(
    "worldometer_data",
    ("country_region",),
    "country_region string, continent string, population bigint, total_cases bigint, total_deaths bigint, "
    "total_recovered bigint, active_cases bigint, total_tests bigint",
)
WORLD_DAYS = _row_table(
    "day_wise",
    ("report_date",),
    f"report_date string, {_TOTAL_COUNTS_SCHEMA}, {_NEW_COUNTS_SCHEMA}",
)
REGION_DAYS = _row_table(
    "full_grouped",
    ("report_date", "country_region"),
    f"report_date string, country_region string, {_TOTAL_COUNTS_SCHEMA}, {_NEW_COUNTS_SCHEMA}, who_region string",
)
PROVINCE_DAYS = _row_table(
    "covid_19_clean_complete",
    ("report_date", "country_region", "province_state"),
    f"province_state string, country_region string, lat double, lon double, report_date string, {_TOTAL_COUNTS_SCHEMA}",
)
COUNTY_DAYS = _row_table(
    "usa_county_wise",
    ("county", "state_name", "report_date"),
    "county string, state_name string, lat double, lon double, report_date string, confirmed bigint, deaths bigint",
)
EPIDEMIC_TABLES = (REGION_TOTALS, WORLD_DAYS, REGION_DAYS, PROVINCE_DAYS, COUNTY_DAYS)
ROW_TABLES = (VIDEOS, *EPIDEMIC_TABLES)

CATEGORIES = Table(
    "video_categories", ("category_id",), "category_id bigint, category_name string"
)
DELIVERIES = Table(
    "landing_files",
    ("file_id",),
    "file_id bigint, arrived_at timestamp, folder string, file_name string, file_bytes binary",
)
REQUESTS = Table(
    "panel_requests",
    ("request_id",),
    "request_id bigint, requested_at timestamp, request_kind string, target_name string, file_bytes binary",
)
