"""Read landing folders as deliveries: ``file_id``, ``arrived_at``, ``folder``, ``file_name``, ``file_bytes``.

A file stored under its plain name may be overwritten by the next delivery; its arrival time is its modification
time. Alternatively, each delivery is stored under a timestamped name, ``<UTC time>~<id>~<percent-encoded name>``,
such as ``2021-02-15T060000.000000Z~17~USvideos.csv``.

Subfolders are not read. Every delivery has a ``uri``, which the parser uses to read content that is not loaded inline.
This applies to all files in a batch listing and to large files in a stream.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_to_timestamp,
    try_url_decode,
    when,
    xxhash64,
)

from tarn.scratch import checkpoint
from tarn.sources.csv_files import large_file_bytes
from tarn.sources.dataset import FILES_OF_ANY_AGE, MICRO_BATCH_BYTES
from tarn.sources.filesystem import Location, escape_glob_path
from tarn.sources.raw_files import list_files

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HHmmss.SSSSSSX"
_TIMESTAMPED_NAME_PATTERN = r"(?s)\A(\d{4}-\d\d-\d\dT\d{6}\.\d{6}Z)~(-?\d+)~(.*)\z"
# With partition discovery, a subfolder such as year=2020 would make Spark read the subfolders instead of the folder.
_NO_PARTITION_DISCOVERY = {"recursiveFileLookup": True}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_METADATA_EXPRS = (
    "_metadata.file_path AS uri",
    "_metadata.file_modification_time AS modified_at",
    "_metadata.file_size AS byte_count",
)


def read_folder(
    spark: SparkSession, path: str, folder: str, skip: DataFrame | None = None
) -> DataFrame:
    """Return the files in ``path`` as deliveries to ``folder``, excluding those whose ``file_id`` is in ``skip``.

    The folder is listed eagerly. Files are opened only when parsed, so a run reads only the new files it needs.
    """
    deliveries = _to_deliveries(list_files(spark, path), folder)
    return checkpoint(
        deliveries if skip is None else deliveries.join(skip, "file_id", "left_anti")
    )


def stream_folder(
    spark: SparkSession, path: str, folder: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Return new files in ``path`` as a stream of deliveries.

    Spark's file source skips empty files, plain names that start with ``_`` or ``.``, and already processed paths.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**FILES_OF_ANY_AGE)
    )
    listing = reader.load(
        escape_glob_path(path),
        maxBytesPerTrigger=batch_bytes,
        **_NO_PARTITION_DISCOVERY,
    )
    return _to_deliveries(
        _read_file_contents(
            listing.filter(_is_direct_child(spark, path, col("_metadata.file_path")))
        ),
        folder,
    )


def _is_direct_child(spark: SparkSession, path: str, uri: Column) -> Column:
    """Check whether a file under ``path`` is a direct child. Avoids a regex because it runs on every listed file."""
    max_depth = str(Location(spark, path)).rstrip("/").count("/") + 2
    normalized_uri = replace(uri, lit(":///"), lit(":/"))
    return substring_index(normalized_uri, "/", max_depth) == normalized_uri


def _read_file_contents(scan: DataFrame) -> DataFrame:
    """Load the content of small files only. Uses two scans filtered on metadata so that large files are never read."""
    is_large = col("_metadata.file_size") > large_file_bytes(scan)
    small_files = scan.filter(~is_large).selectExpr(
        *_FILE_METADATA_EXPRS, "content AS file_bytes"
    )
    return small_files.unionByName(
        scan.filter(is_large).selectExpr(*_FILE_METADATA_EXPRS),
        allowMissingColumns=True,
    )


def _to_deliveries(files: DataFrame, folder: str) -> DataFrame:
    name = _percent_decode(_last_segment(col("uri")))
    timestamp, file_id, encoded_name = (
        regexp_extract("name", _TIMESTAMPED_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    # Hash the name rather than the full URI, which batch listings and streams format differently.
    derived_id = xxhash64(lit(folder), "name", "modified_at", "byte_count")
    return files.withColumn("name", name).select(
        coalesce(file_id.try_cast("long"), derived_id).alias("file_id"),
        coalesce(
            try_to_timestamp(timestamp, lit(_TIMESTAMP_FORMAT)), "modified_at"
        ).alias("arrived_at"),
        lit(folder).alias("folder"),
        when(timestamp != "", _percent_decode(encoded_name))
        .otherwise(col("name"))
        .alias("file_name"),
        *files.columns,
    )


def _last_segment(uri: Column) -> Column:
    return substring_index(uri, "/", -1)


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
