"""Read any number of CSV files, each with its own header and encoding, in one Spark job."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    first,
    lit,
    octet_length,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tarn.functions.csv_text import split_csv
from tarn.functions.numbers import or_zero
from tarn.functions.text_values import ValueKind
from tarn.operators.joins import broadcast_if_small
from tarn.scratch import checkpoint, spill
from tarn.sources.csv_blocks import split_into_parts, strip_byte_order_mark
from tarn.sources.raw_files import read_text, repartition_for_reading

LARGE_FILE_SETTING = "spark.tarn.csv.largeFileBytes"
_LARGE_FILE_BYTES = 16 * 1024 * 1024
_BLOCKS_PER_LARGE_FILE = 16
# Spark sends Python workers batches of up to 10,000 rows or 64 MB. This keeps them near 5 MB regardless of file size.
_SLICE_BYTES = 512

_FILE_ERROR_EXPR = """CASE
    WHEN NOT is_utf8 AND NOT file._fallback THEN 'bad_encoding'
    WHEN open_quote THEN 'open_quote'
    WHEN header IS NULL THEN 'no_header'
    WHEN widest > size(header) THEN 'long_record'
END AS damage"""
_SHORT_RECORDS_EXPR = (
    "record_count - if(widest = size(header), widest_records, 0) AS short_records"
)
# Fields absent from short records also count as missing values.
_COLUMN_PROFILES_EXPR = f"""transform(header, (name, i) -> named_struct(
    'column_no', i + 1,
    'column_name', name,
    'kinds', nvl(get(kinds, i), 0) | if(nvl(get(value_counts, i), 0) < record_count, {ValueKind.MISSING.value}, 0),
    'value_count', nvl(get(value_counts, i), 0)
)) AS columns"""


class BadFile(ValueError):
    """Raised when a file cannot be loaded and skipping it is not allowed."""


class CsvFiles:
    """Parse CSV files from a ``file_bytes`` or ``uri`` column. Other columns identify the file and are passed through.

    Where ``latin1_fallback`` is true, a file that is not valid UTF-8 is decoded entirely as Latin-1. Where ``skip`` is
    true, the file's size is reported but it is not parsed and is treated as empty. Large files are split into parts on
    first use and written to ``folder``, which defaults to a temporary directory that lasts until the application ends.

    ``summaries`` and ``parts`` each scan the files. With ``parse_once``, they share one scan whose records are spilled
    to ``folder``, which also keeps the two consistent if a file is overwritten between calls.
    """

    def __init__(
        self,
        files_df: DataFrame,
        latin1_fallback: Column | bool = False,
        profile: bool = False,
        folder: str | None = None,
        skip: Column | bool = False,
        parse_once: bool = False,
    ):
        file_size = byte_count(files_df)
        is_large = ~lit(skip) & (file_size > large_file_bytes(files_df))
        flags = {
            "_fallback": lit(latin1_fallback),
            "_skip": lit(skip),
            "_large": is_large,
        }
        flagged_df = files_df.withColumns({"byte_count": file_size, **flags})
        content_cols = [name for name in files_df.columns if name == "file_bytes"]
        self._files = flagged_df.select(
            struct("*").dropFields("file_bytes").alias("file"), *content_cols
        )
        self._profile = profile
        self._folder = folder
        self._parse_once = parse_once
        self._has_large: bool | None = None
        self._large: _LargeFiles | None = None

    def summaries(self) -> DataFrame:
        """Return one summary row per file, materialized eagerly in one pass without shuffling parsed records.

        Adds ``byte_count``, ``is_utf8``, ``header``, ``record_count``, ``short_records`` and ``damage``, which is
        null or one of ``bad_encoding``, ``no_header``, ``open_quote`` and ``long_record``. With ``profile``,
        ``columns`` lists each header field's ``column_no``, ``column_name``, observed ``kinds`` and ``value_count``.
        """
        stats_df = (
            self._parsed.drop("records")
            if self._parse_once
            else checkpoint(_parse_parts(self._whole(), self._profile))
        )
        if large_files := self._large_files(stats_df):
            stats_df = stats_df.filter("NOT file._large").unionByName(
                large_files.summaries
            )
        extra_exprs = [
            "record_count",
            _SHORT_RECORDS_EXPR,
            *([_COLUMN_PROFILES_EXPR] if self._profile else []),
        ]
        return _with_validation_result(stats_df, *extra_exprs)

    def parts(self, only: Callable[[Column], Column] | None = None) -> DataFrame:
        """Return one row per file part. Only large files have multiple parts.

        Adds the file's ``byte_count``, ``is_utf8``, ``header`` and ``damage``; the part's data ``records``, as
        arrays with nulls for missing values; and its record offset, ``records_before``. ``only`` is a predicate on
        a struct of the file's columns that selects which files to parse.
        """
        file_filter = only(col("file")) if only else lit(True)
        if self._parse_once:
            parsed_df = self._parsed.filter(file_filter).drop("kinds", "value_counts")
        else:
            parsed_df = _parse_parts(self._whole(file_filter), records=True)
        parsed_df = parsed_df.filter("NOT file._large").selectExpr(
            "*", "0L AS records_before"
        )
        if large_files := self._large_files(self._files):
            parsed_df = parsed_df.union(
                large_files.parts(file_filter).select(parsed_df.columns)
            )
        return _with_validation_result(parsed_df, "records_before", "records")

    @cached_property
    def _parsed(self) -> DataFrame:
        return spill(
            _parse_parts(self._whole(), self._profile, records=True), self._folder
        )

    def _whole(self, file_filter: Column | bool = True) -> DataFrame:
        """Return each file's ``content`` or ``uri`` for single-task parsing, or null if it is skipped or large."""
        files_df = self._files.filter(lit(file_filter))
        if "file_bytes" not in files_df.columns:
            uri_expr = "if(NOT (file._skip OR file._large), file.uri, NULL) AS uri"
            return repartition_for_reading(
                files_df.selectExpr("file", uri_expr, "true AS is_first_part")
            )
        content_df = files_df.selectExpr(
            "file",
            "is_valid_utf8(string(file_bytes)) AS is_utf8",
            "if(file._skip OR file._large, NULL, file_bytes) AS content",
            "true AS is_first_part",
        ).withColumn("content", strip_byte_order_mark(col("content")))
        return (
            content_df.hint("rebalance", "file")
            if self._leaves_cores_idle
            else content_df
        )

    @cached_property
    def _leaves_cores_idle(self) -> bool:
        """Whether the scan uses at most half the cores. If so, rebalance, since parsing costs more than a shuffle."""
        num_cores = self._files.sparkSession.sparkContext.defaultParallelism
        partition_ids_df = self._files.select(spark_partition_id())
        # Some splits may contain no row group, so count the non-empty partitions. This does not read file contents.
        return (
            partition_ids_df.rdd.getNumPartitions() <= 2 * num_cores
            and 2 * len(partition_ids_df.distinct().collect()) <= num_cores
        )

    def _large_files(self, listing_df: DataFrame) -> "_LargeFiles | None":
        """Detect large files once. Pass the cheapest ``listing_df`` available, as sizing a file may read it."""
        if self._has_large is None:
            self._has_large = listing_df.filter("file._large").count() > 0
            if self._has_large:
                large_files_df = self._files.filter("file._large")
                self._large = _LargeFiles(
                    large_files_df, self._profile, self._folder, self._parse_once
                )
        return self._large


class _LargeFiles:
    """Parse large files in parts. Per-file groups stay small: one narrow row per part, or about one per megabyte."""

    def __init__(
        self, files_df: DataFrame, profile: bool, folder: str | None, parse_once: bool
    ):
        self._parts = split_into_parts(
            files_df,
            max(1, large_file_bytes(files_df) // _BLOCKS_PER_LARGE_FILE),
            folder,
        )
        self._found = spill(
            _parse_parts(self._parts, profile, records=parse_once), folder
        )
        self.summaries = checkpoint(self._summed_up(profile))

    def parts(self, file_filter: Column) -> DataFrame:
        preceding_window = (
            Window.partitionBy("file")
            .orderBy("part")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        record_offset = or_zero(F.sum("record_count").over(preceding_window)).alias(
            "records_before"
        )
        offsets_df = (
            self._found.filter(file_filter)
            .select("file", "part", record_offset)
            .join(self.summaries, "file")
        )
        has_records = "records" in self._found.columns
        records_df = (
            self._found.filter(file_filter)
            if has_records
            else _parse_parts(self._parts.filter(file_filter), records=True)
        )
        return records_df.select("file", "part", "records").join(
            broadcast_if_small(offsets_df), ["file", "part"]
        )

    def _summed_up(self, profile: bool) -> DataFrame:
        def aggregate_elementwise(
            col_name: str, array_type: str, combine: Callable[[Column, Column], Column]
        ) -> Column:
            def merge_arrays(acc: Column, values: Column) -> Column:
                return zip_with(
                    acc,
                    values,
                    lambda left, right: combine(or_zero(left), or_zero(right)),
                )

            return aggregate(
                collect_list(col_name), array().cast(array_type), merge_arrays
            ).alias(col_name)

        is_widest = col("widest") == F.max("widest").over(Window.partitionBy("file"))
        agg_exprs = [
            first("header", ignorenulls=True).alias("header"),
            bool_or("open_quote").alias("open_quote"),
            F.sum("record_count").alias("record_count"),
            F.max("widest").alias("widest"),
            F.sum(when(col("is_widest"), col("widest_records"))).alias(
                "widest_records"
            ),
        ]
        if profile:
            agg_exprs.append(
                aggregate_elementwise(
                    "kinds", "array<int>", lambda left, right: left.bitwiseOR(right)
                )
            )
            agg_exprs.append(
                aggregate_elementwise(
                    "value_counts", "array<bigint>", lambda left, right: left + right
                )
            )
        return (
            self._found.withColumn("is_widest", is_widest)
            .groupBy("file", "is_utf8")
            .agg(*agg_exprs)
        )


def explode_data_records(parts_df: DataFrame, *keep: str) -> DataFrame:
    """Explode ``CsvFiles.parts`` to one row per data record: ``keep`` columns, 1-based ``record_no`` and ``fields``."""
    exploded_df = parts_df.select(
        *keep, "records_before", posexplode("records").alias("index", "fields")
    )
    return exploded_df.selectExpr(
        *keep, "records_before + index + 1 AS record_no", "fields"
    )


def fields_at(positions: str, count: int) -> Column:
    """Select ``fields`` at the first ``count`` indices in the array column ``positions``; missing fields are null."""
    return expr(
        f"array({', '.join(f'get(fields, get({positions}, {index}))' for index in range(count))})"
    )


def large_file_bytes(files_df: DataFrame) -> int:
    """Return the size threshold above which a file is parsed by multiple tasks."""
    return int(
        files_df.sparkSession.conf.get(LARGE_FILE_SETTING, str(_LARGE_FILE_BYTES))
    )


def byte_count(files_df: DataFrame) -> Column:
    """Return the file size from the ``byte_count`` column if present, otherwise the length of ``file_bytes``."""
    return expr(
        "byte_count"
        if "byte_count" in files_df.columns
        else "coalesce(octet_length(file_bytes), 0L)"
    )


def _parse_parts(
    parts_df: DataFrame, profile: bool = False, records: bool = False
) -> DataFrame:
    if "uri" in parts_df.columns:
        source_col = "uri"
        text = col("uri")
        reader = read_text
        has_more = False
    else:
        decoded = expr(
            "coalesce(if(is_utf8, string(content), decode(content, 'ISO-8859-1')), '')"
        )
        parts_df = parts_df.withColumn("content", explode(_slice_text(decoded)))
        source_col = "content"
        text = col("content.bytes")
        reader = None
        has_more = col("content.goes_on")
    parsed_df = parts_df.withColumn(
        "found",
        split_csv(text, col("is_first_part"), records, profile, reader, has_more),
    )
    return parsed_df.filter("found IS NOT NULL").selectExpr(
        f"* EXCEPT ({source_col}, is_first_part, found)", "found.*"
    )


def _slice_text(text: Column) -> Column:
    """Split text into one or more ``bytes`` slices, with ``goes_on`` set on all but the last."""

    def split_bytes(text_bytes: Column) -> Column:
        def slice_at(offset: Column) -> Column:
            has_more = octet_length(text_bytes) - offset >= _SLICE_BYTES
            return struct(
                substring(text_bytes, offset + 1, _SLICE_BYTES).alias("bytes"),
                has_more.alias("goes_on"),
            )

        return transform(
            sequence(lit(0), octet_length(text_bytes), lit(_SLICE_BYTES)), slice_at
        )

    # Bind the text to a lambda argument so it is evaluated once. A column reference would be copied for every slice.
    return transform(array(text.cast("binary")), split_bytes)[0]


def _with_validation_result(parsed_df: DataFrame, *extra_exprs: str) -> DataFrame:
    return parsed_df.selectExpr(
        "file.*", "is_utf8", "header", _FILE_ERROR_EXPR, *extra_exprs
    ).drop("_fallback", "_skip", "_large")
