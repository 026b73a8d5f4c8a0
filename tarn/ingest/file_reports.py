"""Read-only reports on delivered files. These never modify a table or fail on a bad file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    bit_or,
    col,
    explode,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    rank,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from tarn.functions.literals import text_array
from tarn.functions.rows import prepend_key_hash
from tarn.functions.text_values import parse, narrowest_type_expr
from tarn.ingest.feeds import (
    DELIVERY_ORDER,
    Feed,
    get_baseline_headers,
    delivered_files,
    is_source_file,
    positions_in_header,
    filter_valid_files,
    source_files,
    with_status,
)
from tarn.operators.joins import broadcast_if_small
from tarn.operators.ordered import with_previous
from tarn.scratch import checkpoint
from tarn.sources.csv_files import explode_data_records


def validate_files(deliveries_df: DataFrame) -> DataFrame:
    """Report each delivery's ``status``: ``ignored``, a rejection reason, or ``ok`` with its record counts."""
    is_ok = col("status") == "ok"
    return with_status(delivered_files(deliveries_df).summaries()).select(
        "file_id",
        "table_name",
        "byte_count",
        "is_utf8",
        when(isnull("table_name"), "ignored").otherwise(col("status")).alias("status"),
        *(
            when(is_ok, col(count_col)).alias(count_col)
            for count_col in ("record_count", "short_records")
        ),
    )


def read_records(
    deliveries_df: DataFrame, feed: Feed, column_types: Mapping[str, str]
) -> DataFrame:
    """Read all records from a feed's valid files as ``column_types``, with ``file_id`` and ``record_no``.

    Columns are matched by exact header name. Missing columns and values of the wrong type are null.
    """
    parts_df = filter_valid_files(source_files(deliveries_df, [feed]).parts(), [feed])
    parts_df = parts_df.withColumn(
        "positions", positions_in_header(text_array(column_types))
    )
    typed_cols = [
        parse(expr(f"get(fields, positions[{index}])"), data_type).alias(name)
        for index, (name, data_type) in enumerate(column_types.items())
    ]
    return explode_data_records(parts_df, "file_id", "positions").select(
        "file_id", "record_no", *typed_cols
    )


def detect_schema_drift(deliveries_df: DataFrame) -> DataFrame:
    """Report ``added``, ``missing`` and ``moved`` columns in each valid file, relative to its table's first file."""
    headers_df = filter_valid_files(source_files(deliveries_df).summaries()).select(
        "table_name", *DELIVERY_ORDER, "header"
    )
    old_pos = col("baseline_position")
    new_pos = col("file_position")
    positions = {
        name: nullif(array_position(header, col("column_name")).cast("int"), lit(0))
        for name, header in (
            ("baseline_position", "baseline"),
            ("file_position", "header"),
        )
    }
    return (
        headers_df.join(
            broadcast_if_small(get_baseline_headers(headers_df)), "table_name"
        )
        .filter(col("header") != col("baseline"))
        .withColumn("fits", sort_array("header") == sort_array("baseline"))
        .withColumn("column_name", explode(array_union("baseline", "header")))
        .withColumns(positions)
        .filter(~old_pos.eqNullSafe(new_pos))
        .withColumn(
            "drift",
            when(old_pos.isNull(), "added")
            .when(new_pos.isNull(), "missing")
            .otherwise("moved"),
        )
        .select("file_id", "table_name", "column_name", "drift", *positions, "fits")
    )


def infer_widened_schemas(deliveries_df: DataFrame) -> DataFrame:
    """Infer each column's type and ``value_count`` across all valid files matching its table's baseline columns.

    All column sets are profiled in one pass, then filtered to the set in each table's first file.
    """
    files_df = filter_valid_files(source_files(deliveries_df, profile=True).summaries())
    profiles_df = (
        files_df.withColumn("layout", sha2(to_json(sort_array("header")), 256))
        .select("table_name", "layout", *DELIVERY_ORDER, inline("columns"))
        .groupBy(*prepend_key_hash(["table_name", "layout", "column_name"]))
        .agg(
            F.min(struct(*DELIVERY_ORDER, "column_no")).alias("first"),
            bit_or("kinds").alias("kinds"),
            F.sum("value_count").alias("value_count"),
        )
    )
    arrival_rank = rank().over(
        Window.partitionBy("table_name").orderBy("first.arrived_at", "first.file_id")
    )
    return (
        profiles_df.withColumn("seniority", arrival_rank)
        .filter(col("seniority") == 1)
        .select(
            "table_name",
            "column_name",
            "first.column_no",
            narrowest_type_expr(col("kinds")).alias("data_type"),
            "value_count",
        )
    )


def classify_redeliveries(deliveries_df: DataFrame) -> DataFrame:
    """Classify each source file as ``new``, ``unchanged`` or ``rewritten`` against the last delivery at its path.

    Files are compared by SHA-256, so their contents are read once and never shuffled.
    """
    path_cols = ["folder", "file_name"]
    digest = unhex(sha2("file_bytes", 256)).alias("digest")
    digests_df = checkpoint(
        deliveries_df.filter(is_source_file()).select(
            *path_cols, *DELIVERY_ORDER, digest
        )
    )
    status = (
        when(col("previous").isNull(), "new")
        .when(col("previous.digest") == col("digest"), "unchanged")
        .otherwise("rewritten")
    )
    return with_previous(
        digests_df, path_cols, DELIVERY_ORDER, ["file_id", "digest"]
    ).select(
        "file_id",
        *path_cols,
        col("previous.file_id").alias("previous_file_id"),
        status.alias("status"),
    )
