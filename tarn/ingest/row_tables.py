"""Build a dataset from delivered files: one typed row per record, with delivery metadata and no deduplication.

Keyed tables hold only the latest record for each key. Histories, audits and video trend analyses
need every record, so they read these row tables instead.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat_ws,
    inline,
    map_from_arrays,
    regexp_replace,
    struct,
    unix_micros,
    upper,
    when,
)

from tarn.concurrency import map_concurrently
from tarn.functions.literals import text_array
from tarn.functions.names import distinct_column_names
from tarn.functions.text_values import convert, narrowest_type
from tarn.ingest.feeds import (
    DELIVERY_ORDER,
    EPIDEMIC_FEED,
    VIDEO_FEED,
    positions_in_header,
    filter_valid_files,
    source_files,
)
from tarn.operators.joins import broadcast_if_small
from tarn.operators.ordered import with_running_totals
from tarn.scratch import spill, working_folder
from tarn.sources.csv_files import explode_data_records, fields_at
from tarn.sources.dataset import (
    CATEGORIES,
    DELIVERIES,
    DELIVERY_COLUMNS,
    REQUESTS,
    ROW_TABLES,
    VIDEOS,
    table_path,
)
from tarn.sources.filesystem import escape_glob_path

# Maps each column of a row table to its header name and type.
Layout = Mapping[str, tuple[str, str]]


def write_row_tables(deliveries: DataFrame, data_dir: str) -> dict[str, DataFrame]:
    """Write the records of all valid files to row tables in ``data_dir`` and return them. They must not exist yet.

    All video files go to one table, with ``country`` derived from the file name. Declared tables are always written.
    An epidemic file with any other name gets a table with the union of all columns delivered under that name.

    Columns are resolved by header name, so files with different schemas are included: missing columns and values of
    the wrong type become null. ``loaded_at`` is the file's arrival time, and ``row_ord`` follows delivery order.
    """
    spark = deliveries.sparkSession
    with working_folder(spark, "rows") as folder:
        files = source_files(deliveries, profile=True, folder=folder, parse_once=True)
        valid_files = filter_valid_files(files.summaries()).withColumn(
            "target", _target_table_name()
        )
        record_counts = valid_files.select(*DELIVERY_ORDER, "record_count")
        end_offsets = with_running_totals(
            record_counts, [], DELIVERY_ORDER, {"last_row": "record_count"}
        )
        start_offsets = broadcast_if_small(
            end_offsets.selectExpr("file_id", "last_row - record_count AS rows_before")
        )

        layouts = {table.name: table.file_columns for table in ROW_TABLES}
        layouts |= _infer_layouts(valid_files.filter(~col("target").isin(*layouts)))
        parts = (
            files.parts()
            .withColumn("target", _target_table_name())
            .join(start_offsets, "file_id")
        )
        video_records = _extract_records(parts, {VIDEOS.name: layouts[VIDEOS.name]})
        # The smaller tables share a single pass over the parsed files.
        other_records = spill(
            _extract_records(parts.filter(col("target") != VIDEOS.name), layouts),
            folder,
            "target",
        )

        def write_table(name: str) -> DataFrame:
            records = other_records.filter(col("target") == name)
            metadata_columns = DELIVERY_COLUMNS
            if name == VIDEOS.name:
                records = video_records.withColumn("country", _country())
                metadata_columns = (*DELIVERY_COLUMNS, "country")
            cast_exprs = [
                convert(col("fields")[index], "string", data_type).alias(column)
                for index, (column, (_, data_type)) in enumerate(layouts[name].items())
            ]
            df = records.select(*metadata_columns, *cast_exprs)
            df.write.parquet(table_path(data_dir, name))
            return spark.read.schema(df.schema).parquet(
                escape_glob_path(table_path(data_dir, name))
            )

        return dict(zip(layouts, map_concurrently(spark, write_table, layouts)))


def _target_table_name() -> Column:
    """Return a file's row table name, prefixed if the dataset reserves it or readers would treat it as hidden."""
    name = col("table_name")
    needs_prefix = name.isin(
        VIDEOS.name, CATEGORIES.name, DELIVERIES.name, REQUESTS.name
    ) | name.startswith("_")
    return (
        when(col("folder") == VIDEO_FEED.folder, VIDEOS.name)
        .when(needs_prefix, concat_ws("-", "folder", name))
        .otherwise(name)
    )


def _country() -> Column:
    return upper(
        regexp_replace("table_name", f"^{VIDEO_FEED.table_prefix}|videos$", "")
    )


def _infer_layouts(files: DataFrame) -> dict[str, Layout]:
    """Infer each target's layout: all header names in first-seen order, each with a type that fits all its values."""
    profiles = files.select("target", *DELIVERY_ORDER, inline("columns")).groupBy(
        "target", "column_name"
    )
    first_seen = F.min(struct(unix_micros("arrived_at"), "file_id", "column_no"))
    types_by_target = defaultdict(dict)
    for target, header, kinds, _ in sorted(
        profiles.agg(bit_or("kinds"), first_seen).collect(), key=lambda row: row[3]
    ):
        types_by_target[target][header] = (
            "string" if header in EPIDEMIC_FEED.text_columns else narrowest_type(kinds)
        )
    return {
        target: dict(
            zip(
                distinct_column_names(list(column_types), DELIVERY_COLUMNS),
                column_types.items(),
            )
        )
        for target, column_types in types_by_target.items()
    }


def _extract_records(parts: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Extract numbered records for each ``target`` in ``layouts``, with ``fields`` in its row table's column order."""
    headers = [[header for header, _ in layout.values()] for layout in layouts.values()]
    target_header = map_from_arrays(
        text_array(layouts), array(*map(text_array, headers))
    )[col("target")]
    target_parts = parts.filter(col("target").isin(*layouts)).withColumn(
        "positions", positions_in_header(target_header)
    )
    return explode_data_records(
        target_parts, "target", "table_name", "arrived_at", "rows_before", "positions"
    ).select(
        "target",
        "table_name",
        (col("rows_before") + col("record_no")).alias("row_ord"),
        col("arrived_at").alias("loaded_at"),
        fields_at("positions", max(map(len, headers))).alias("fields"),
    )
