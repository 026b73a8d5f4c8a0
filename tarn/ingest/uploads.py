"""Upload arbitrary CSV files as tables and drop tables, individually or from a request log.

An upload overwrites its table and is never merged. A request log is validated in bulk, and only the final
state is written, once per table.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lower,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from tarn.functions.names import distinct_column_names, is_valid_table_name
from tarn.functions.numbers import or_zero
from tarn.functions.text_values import narrowest_type, narrowest_type_expr
from tarn.operators.joins import broadcast_if_small
from tarn.operators.ordered import with_running_totals, with_previous
from tarn.operators.profile import PREVIEW_ROWS
from tarn.scratch import spill, working_folder
from tarn.sources.csv_files import BadFile, CsvFiles, explode_data_records
from tarn.sources.lake import Lake
from tarn.sources.landing import read_folder

logger = logging.getLogger(__name__)

REQUEST_ORDER = ("requested_at", "request_id")


def read_csv(
    spark: SparkSession,
    path: str,
    latin1_fallback: bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Read a CSV file, or its first ``rows`` records, inferring column types from the entire file.

    Raises ``BadFile`` if the file is malformed or ``path`` is not a single file.
    """
    csv_file = CsvFiles(
        read_folder(spark, path, "upload"),
        latin1_fallback,
        profile=True,
        parse_once=True,
    )
    summaries = csv_file.summaries().select("damage", "columns").take(2)
    if len(summaries) != 1 or summaries[0].damage:
        raise BadFile(
            f"{path} cannot be read: {summaries[0].damage if len(summaries) == 1 else 'not a single file'}"
        )
    records = explode_data_records(csv_file.parts())
    if rows is not None:
        records = records.orderBy("record_no").limit(rows)
    return _cast_records(records, summaries[0].columns)


def preview_csv(spark: SparkSession, path: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of a file as ``import_csv`` would store them."""
    return read_csv(spark, path, rows=rows)


def import_csv(lake: Lake, path: str, table: str) -> DataFrame:
    """Store a CSV file as ``table``, replacing any table of that name, and return it.

    An invalid table name or a malformed file raises before anything is written.
    """
    lake.recover(table)
    return lake.replace(table, read_csv(lake.spark, path))


def infer_schemas(requests: DataFrame) -> DataFrame:
    """Return the inferred type and null count for each column of each readable upload."""
    return (
        CsvFiles(
            _filter_uploads(requests).select("request_id", "file_bytes"), profile=True
        )
        .summaries()
        .filter(col("damage").isNull())
        .select("request_id", "record_count", inline("columns"))
        .select(
            "request_id",
            "column_no",
            "column_name",
            narrowest_type_expr(col("kinds")).alias("data_type"),
            (col("record_count") - col("value_count")).alias("null_count"),
        )
    )


def preview_requests(requests: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Preview the first ``rows`` records of each readable upload, with one output row per cell.

    ``value`` is the field's text, or null if it is missing. The entire file is validated, so a file with malformed
    records beyond the previewed rows has no preview.
    """
    parts = CsvFiles(
        _filter_uploads(requests).select("request_id", "file_bytes")
    ).parts()
    remaining_count = (rows - col("records_before")).cast("int")
    preview_parts = parts.filter(
        col("damage").isNull() & (col("records_before") < rows)
    )
    return (
        explode_data_records(
            preview_parts.withColumn("records", F.slice("records", 1, remaining_count)),
            "request_id",
            "header",
        )
        .select("*", posexplode("header").alias("index", "column_name"))
        .selectExpr(
            "request_id",
            "record_no",
            "index + 1 AS column_no",
            "column_name",
            "get(fields, index) AS value",
        )
    )


def import_uploads(requests: DataFrame, lake: Lake) -> DataFrame:
    """Apply the uploads in a request log in order and return a per-upload report.

    ``status`` is ``bad_name``, ``bad_file``, ``created`` or ``replaced``. Accepted uploads include their
    row, column and null counts, and ``is_current`` marks the latest accepted upload for each table.
    """
    validated_requests = _ValidatedRequests(_filter_uploads(requests))
    sort_key = struct(*REQUEST_ORDER)
    first_last_ids = broadcast_if_small(
        validated_requests.rows.dropna(subset="row_count")
        .groupBy("table_name")
        .agg(
            min_by("request_id", sort_key).alias("first_id"),
            max_by("request_id", sort_key).alias("last_id"),
        )
    )
    is_new = (col("request_id") == col("first_id")) & ~col("table_name").isin(
        lake.tables()
    )
    status = (
        when(col("table_name").isNull(), "bad_name")
        .when(col("row_count").isNull(), "bad_file")
        .when(is_new, "created")
        .otherwise("replaced")
    )
    validated_requests.store(
        dict(first_last_ids.select("table_name", "last_id").collect()), lake
    )
    return validated_requests.rows.join(first_last_ids, "table_name", "left").select(
        "request_id",
        "table_name",
        status.alias("status"),
        "row_count",
        "column_count",
        "null_cells",
        col("request_id").eqNullSafe(col("last_id")).alias("is_current"),
    )


def apply_requests(requests: DataFrame, lake: Lake) -> DataFrame:
    """Apply a log of ``upload`` and ``drop`` requests in order and return a per-request report.

    ``outcome`` is ``refused``, ``created``, ``replaced``, ``dropped`` or ``not_found``; ``lake_tables`` and
    ``lake_rows`` are the lake's table and row counts after the request. A table's state after a valid request
    depends only on that request, so a per-table lag and a running sum avoid replaying the log.
    """
    is_drop = (col("request_kind") == "drop") & col("table_name").isNotNull()
    target = when(is_drop | col("row_count").isNotNull(), col("table_name")).alias(
        "target"
    )
    validated_requests = _ValidatedRequests(requests)
    events = validated_requests.rows.select(
        *REQUEST_ORDER, "table_name", target, "row_count"
    )
    if lake.tables():
        # Treat existing tables as uploads with a null timestamp, so they sort before all requests.
        existing_tables = lake.overview().withColumnRenamed("table_name", "target")
        events = events.unionByName(existing_tables, allowMissingColumns=True)

    rows_before = col("previous.row_count")
    rows_after = col("row_count")
    deltas = {
        "lake_tables": rows_after.isNotNull().cast("int")
        - rows_before.isNotNull().cast("int"),
        "lake_rows": or_zero(rows_after) - or_zero(rows_before),
    }
    transitions = with_previous(events, ["target"], REQUEST_ORDER, ["row_count"])
    history = with_running_totals(transitions, [], REQUEST_ORDER, deltas).dropna(
        subset="request_id"
    )

    last_upload_id = max_by(
        when(rows_after.isNotNull(), col("request_id")), struct(*REQUEST_ORDER)
    )
    final_uploads = dict(
        history.dropna(subset="target").groupBy("target").agg(last_upload_id).collect()
    )
    validated_requests.store(
        {
            table: request_id
            for table, request_id in final_uploads.items()
            if request_id is not None
        },
        lake,
    )
    for table, request_id in final_uploads.items():
        if request_id is None:
            lake.drop(table, missing_ok=True)
    logger.info(
        "The lake now holds these tables: %s", ", ".join(lake.tables()) or "none"
    )

    outcome = (
        when(col("target").isNull(), "refused")
        .when(
            rows_after.isNotNull(),
            when(rows_before.isNull(), "created").otherwise("replaced"),
        )
        .otherwise(when(rows_before.isNull(), "not_found").otherwise("dropped"))
    )
    return history.select("request_id", "table_name", outcome.alias("outcome"), *deltas)


class _ValidatedRequests:
    """A request log whose table names and files have been validated in a single pass.

    ``rows`` holds each request's ``table_name`` (null if invalid) and, for valid uploads, the ``row_count``,
    ``column_count`` and ``null_cells`` of the resulting table.
    """

    def __init__(self, requests: DataFrame):
        table_name = when(is_valid_table_name(col("target_name")), lower("target_name"))
        is_upload = (col("request_kind") == "upload") & col("table_name").isNotNull()
        request_columns = [*REQUEST_ORDER, "request_kind", "table_name"]
        normalized_df = requests.withColumn("table_name", table_name).select(
            *request_columns, "file_bytes"
        )
        stat_exprs = {
            "row_count": "record_count",
            "column_count": "size(header)",
            "null_cells": "aggregate(columns, 0L, (nulls, column) -> nulls + record_count - column.value_count)",
        }
        stats_if_valid = [
            f"if(damage IS NULL, {expr}, NULL) AS {name}"
            for name, expr in stat_exprs.items()
        ]
        self._files = CsvFiles(normalized_df, profile=True, skip=~is_upload)
        self.rows = self._files.summaries().selectExpr(
            *request_columns, *stats_if_valid, "columns"
        )

    def store(self, request_id_by_table: Mapping[str, int], lake: Lake) -> None:
        """Overwrite each table with the file from the given request."""
        if not request_id_by_table:
            return
        request_ids = list(request_id_by_table.values())
        columns_by_request = dict(
            self.rows.filter(col("request_id").isin(request_ids))
            .select("request_id", "columns")
            .collect()
        )
        parts = self._files.parts(
            only=lambda file: file["request_id"].isin(request_ids)
        )
        with working_folder(lake.spark, "uploads") as folder:
            records = spill(
                explode_data_records(parts, "request_id").drop("record_no"),
                folder,
                "request_id",
            )
            lake.replace_all(
                {
                    table: _cast_records(
                        records.filter(col("request_id") == request_id),
                        columns_by_request[request_id],
                    )
                    for table, request_id in request_id_by_table.items()
                }
            )


def _filter_uploads(requests: DataFrame) -> DataFrame:
    return requests.filter(col("request_kind") == "upload")


def _cast_records(records: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """Cast each record's ``fields`` to named, typed columns using the ``columns`` from the file's summary."""
    cast_exprs = [
        f"CAST(get(fields, {column.column_no - 1}) AS {narrowest_type(column.kinds)})"
        for column in columns
    ]
    return records.selectExpr(*cast_exprs).toDF(
        *distinct_column_names([column.column_name for column in columns])
    )
