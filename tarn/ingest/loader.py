"""Load CSV deliveries into keyed, deduplicated tables, one per file name.

Regardless of the number of files, a load parses each file once and merges each table once:

1. parse and profile all files, take each table's columns from its stored version or its first valid file,
   and widen their types;
2. deduplicate the records of all accepted files in one shuffle, and stage the result partitioned by table;
3. write each table's deduplicated records as its next segment, and publish once all writes are complete.

Only headers and types, one row per table or column, are collected to the driver.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tarn.concurrency import map_concurrently, run_concurrently
from tarn.functions.text_values import KIND_OF_TYPE, ValueKind
from tarn.ingest.feeds import (
    DELIVERY_ORDER,
    EPIDEMIC_FEED,
    VIDEO_FEED,
    Feed,
    target_table_name,
    has_header,
    positions_in_header,
    source_files,
    with_status,
)
from tarn.ingest.keyed_tables import (
    SOURCE,
    TableShape,
    latest_record_rule,
    read_feed,
    stage_merge,
)
from tarn.operators.ordered import with_running_totals
from tarn.scratch import checkpoint, spill, working_folder
from tarn.sources.csv_files import BadFile, explode_data_records, fields_at
from tarn.sources.lake import Lake
from tarn.sources.landing import read_folder

logger = logging.getLogger(__name__)

# Reasons for skipping an otherwise valid file.
TABLE_CONFLICT_REASONS = NAME_TAKEN, OTHER_COLUMNS = "name_taken", "other_columns"

_MIN_WRITER_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class _TableLoadPlan:
    """A table's shape after a load and the total size of its input files."""

    shape: TableShape
    byte_count: int


def ingest_covid(
    spark: SparkSession, folder: str, lake: Lake, strict: bool = False
) -> DataFrame:
    """Load a folder of epidemic CSV files into the lake and return a per-file report."""
    return load_folder(spark, folder, lake, EPIDEMIC_FEED, strict)


def ingest_videos(
    spark: SparkSession, folder: str, lake: Lake, strict: bool = False
) -> DataFrame:
    """Load a folder of trending-video CSV files into the lake and return a per-file report."""
    return load_folder(spark, folder, lake, VIDEO_FEED, strict)


def load_folder(
    spark: SparkSession,
    path: str,
    lake: Lake,
    feed: Feed,
    strict: bool = False,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Run ``load_deliveries`` on the files in ``path``, excluding those whose ``file_id`` is in ``skip``."""
    read_deliveries = partial(read_folder, spark, path, feed.folder)
    return load_deliveries(
        read_deliveries(skip), lake, feed, strict, history=read_deliveries
    )


def load_deliveries(
    deliveries: DataFrame,
    lake: Lake,
    feed: Feed,
    strict: bool = False,
    history: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Merge a feed's source files into their tables. Loading a delivery is idempotent.

    A file is skipped entirely if it is invalid, its columns do not match its table, or the table name is taken by
    another source. With ``strict``, the first such file raises ``BadFile`` before any table is modified.

    A table takes its columns from its earliest valid file. If that file arrives late and has different columns, the
    table is rebuilt from ``history``, which returns all deliveries so far, provided that it goes back far enough.

    The report has one row per source file: ``file_id``, ``arrived_at``, ``file_name``, ``table_name``,
    ``encoding``, ``action`` (``created``, ``updated`` or ``skipped``), the ``reason`` for skipping it, and the
    ``record_count`` of a loaded file.
    """
    return _load(deliveries, lake, feed, strict, history, anew=False)


def with_table_sizes(report: DataFrame, lake: Lake, feed: Feed) -> DataFrame:
    """Add ``table_rows`` to a load report: the table's cumulative distinct key count as of each loaded file."""
    was_loaded = col("action") != "skipped"
    tables = [
        row.table_name
        for row in report.filter(was_loaded).select("table_name").distinct().collect()
    ]
    new_key_counts = (
        read_feed(lake, feed, {}, tables)
        .select("table_name", f"{SOURCE}.first.*")
        .groupBy("table_name", *DELIVERY_ORDER)
        .agg(count("*").alias("new_keys"))
    )
    # Sort each delivery's new key count just before its report row, so the running total includes it.
    events = report.unionByName(new_key_counts, allowMissingColumns=True)
    sort_keys = [*DELIVERY_ORDER, asc_nulls_first("action")]
    totals_df = with_running_totals(
        events, ["table_name"], sort_keys, {"table_rows": "new_keys"}
    ).dropna(subset="action")
    return totals_df.select(
        *report.columns, when(was_loaded, col("table_rows")).alias("table_rows")
    )


def _load(
    deliveries: DataFrame,
    lake: Lake,
    feed: Feed,
    strict: bool,
    history: Callable[[], DataFrame] | None,
    anew: bool,
) -> DataFrame:
    with working_folder(lake.spark, "load") as folder:
        files = source_files(
            deliveries,
            [feed],
            profile=not feed.declared_types,
            folder=folder,
            parse_once=True,
        )
        summaries = checkpoint(with_status(files.summaries(), [feed]))
        incoming_shapes = _infer_incoming_shapes(summaries, feed)
        stored_shapes = {} if anew else _get_stored_shapes(lake, incoming_shapes, feed)
        name_conflicts = [
            table for table, shape in stored_shapes.items() if shape is None
        ]
        shapes = {
            table: _reconcile_shapes(shape, stored_shapes.get(table))
            for table, shape in incoming_shapes.items()
            if table not in name_conflicts
        }
        header_matches = _lookup_by_table(
            {table: has_header(shape.kinds) for table, shape in shapes.items()},
            "boolean",
        )
        is_loadable = (col("status") == "ok") & header_matches

        stale_shapes = {
            table: shape
            for table, shape in shapes.items()
            if incoming_shapes[table].begins_before(shape)
        }
        tables_to_rebuild = (
            _find_rebuildable_tables(stale_shapes, history(), feed)
            if stale_shapes and history
            else []
        )
        is_incremental = ~col("table_name").isin(tables_to_rebuild)
        report = _build_report(
            summaries.filter(is_incremental), is_loadable, shapes, name_conflicts, feed
        )
        if strict:
            _raise_on_skipped_files(report)
        if tables_to_rebuild:
            files_to_reload = history().filter(
                target_table_name([feed]).isin(tables_to_rebuild)
            )
            report = report.union(
                _load(files_to_reload, lake, feed, strict, history=None, anew=True)
            )

        load_plans, latest_records, _ = run_concurrently(
            lake.spark,
            lambda: _incoming(
                summaries.filter(is_loadable & is_incremental), shapes, feed
            ),
            lambda: _stage_latest_records(
                with_status(files.parts(), [feed]).filter(is_loadable & is_incremental),
                shapes,
                feed,
                folder,
            ),
            lambda: _log_outcomes(report),
        )
        _merge(latest_records, load_plans, lake, feed)
    return report


def _stage_latest_records(
    parts: DataFrame, shapes: Mapping[str, TableShape], feed: Feed, folder: str
) -> DataFrame | None:
    """Deduplicate the records in ``parts`` and stage them by table in ``folder``. Return None if there are no tables."""
    if not shapes:
        return None
    # Sort the fields by name to align files with different column orders.
    positions = {
        "key_positions": positions_in_header("key"),
        "positions": positions_in_header(sort_array("header")),
    }
    records = explode_data_records(
        parts.withColumns(positions), "table_name", *DELIVERY_ORDER, *positions
    )
    key = when(
        F.size("key_positions") == 0, expr("array(string(file_id), string(record_no))")
    ).otherwise(
        fields_at("key_positions", max(len(feed.key_of(table)) for table in shapes))
    )
    candidates = records.select(
        "table_name",
        key.alias("key"),
        fields_at(
            "positions", max(len(shape.kinds) for shape in shapes.values())
        ).alias("fields"),
        struct(
            *DELIVERY_ORDER, "record_no", struct(*DELIVERY_ORDER).alias("first")
        ).alias(SOURCE),
    )
    return spill(
        latest_record_rule(["table_name", "key"]).reduce(candidates).drop("key"),
        folder,
        "table_name",
    )


def _merge(
    latest_records: DataFrame,
    incoming: Mapping[str, _TableLoadPlan],
    lake: Lake,
    feed: Feed,
) -> None:
    def stage_table(table: str) -> Callable[[], None]:
        # Coalesce, or every shuffle task would add small files to every table.
        table_df = latest_records.filter(col("table_name") == table).coalesce(
            1 + incoming[table].byte_count // _MIN_WRITER_BYTES
        )
        return stage_merge(lake, table, table_df, incoming[table].shape, feed)

    map_concurrently(
        lake.spark,
        lambda publish: publish(),
        map_concurrently(lake.spark, stage_table, incoming),
    )


def _infer_incoming_shapes(files: DataFrame, feed: Feed) -> dict[str, TableShape]:
    """Infer each table's shape from its earliest valid file. Tables with no valid file are omitted."""
    valid_files = files.filter(col("status") == "ok")
    if feed.declared_types:
        valid_files = valid_files.filter(has_header(feed.declared_types))
    earliest_file = F.min(struct(unix_micros("arrived_at"), "file_id", "header"))
    shapes = {}
    for table, (arrived_at, file_id, header) in (
        valid_files.groupBy("table_name").agg(earliest_file).collect()
    ):
        text_columns = feed.text_columns.union(feed.key_of(table))
        kinds = {
            name: ValueKind.TEXT if name in text_columns else ValueKind.NOTHING
            for name in feed.declared_types or header
        }
        shapes[table] = TableShape(kinds, feed.folder, file_id, arrived_at)
    return shapes


def _get_stored_shapes(
    lake: Lake, tables: Collection[str], feed: Feed
) -> dict[str, TableShape | None]:
    """Return the shapes of the ``tables`` that exist. Those not created by the feed map to None and are not loaded."""

    def read_shape(table: str) -> TableShape | None:
        shape = TableShape.of(lake.read_stored(table).schema)
        return shape if shape and shape.folder == feed.folder else None

    existing_tables = [table for table in lake.tables() if table in tables]
    return dict(
        zip(existing_tables, map_concurrently(lake.spark, read_shape, existing_tables))
    )


def _reconcile_shapes(inferred: TableShape, stored: TableShape | None) -> TableShape:
    """Prefer the stored shape, but take creation metadata and column order from an earlier file with the same columns."""
    if (
        stored
        and inferred.begins_before(stored)
        and inferred.kinds.keys() == stored.kinds.keys()
    ):
        return replace(
            inferred, kinds={name: stored.kinds[name] for name in inferred.kinds}
        )
    return stored or inferred


def _find_rebuildable_tables(
    shapes: Mapping[str, TableShape], history: DataFrame, feed: Feed
) -> list[str]:
    """Return the tables that can be rebuilt without data loss: the file that created them is still in ``history``."""
    first_file_id = _lookup_by_table(
        {table: shape.created_by for table, shape in shapes.items()}, "bigint"
    )
    first_files = history.withColumn("table_name", target_table_name([feed])).filter(
        col("file_id") == first_file_id
    )
    return [
        row.table_name for row in first_files.select("table_name").distinct().collect()
    ]


def _incoming(
    files: DataFrame, shapes: Mapping[str, TableShape], feed: Feed
) -> dict[str, _TableLoadPlan]:
    """Build each table's load plan from the accepted files. Superseded records also count toward type widening."""
    if feed.declared_types:
        declared_kinds = {
            name: KIND_OF_TYPE[data_type]
            for name, data_type in feed.declared_types.items()
        }
        sizes = files.groupBy("table_name").sum("byte_count").collect()
        return {
            table: _TableLoadPlan(shapes[table].widened(declared_kinds), size)
            for table, size in sizes
        }

    profiles = files.select("table_name", "byte_count", inline("columns")).groupBy(
        "table_name", "column_name"
    )
    observed_kinds, sizes = defaultdict(dict), {}
    for table, name, kinds, size in profiles.agg(
        bit_or("kinds"), F.sum("byte_count")
    ).collect():
        observed_kinds[table][name], sizes[table] = kinds, size
    return {
        table: _TableLoadPlan(shapes[table].widened(observed_kinds[table]), size)
        for table, size in sizes.items()
    }


def _lookup_by_table(values: Mapping[str, Column | int], data_type: str) -> Column:
    """Look up the row's ``table_name`` in ``values``, returning null if it is absent."""
    table_name = col("table_name")
    cases = [when(table_name == table, value) for table, value in values.items()]
    return coalesce(*cases, lit(None).cast(data_type))


def _build_report(
    files: DataFrame,
    is_loadable: Column,
    shapes: Mapping[str, TableShape],
    name_conflicts: list[str],
    feed: Feed,
) -> DataFrame:
    is_first_file = col("file_id") == _lookup_by_table(
        {table: shape.created_by for table, shape in shapes.items()}, "bigint"
    )
    is_skipped = col("skipped")
    status = col("status")
    conflict_reason = when(
        col("table_name").isin(name_conflicts), NAME_TAKEN
    ).otherwise(OTHER_COLUMNS)
    return files.withColumn("skipped", ~is_loadable.eqNullSafe(True)).select(
        "file_id",
        "arrived_at",
        "file_name",
        "table_name",
        when(col("is_utf8"), "utf-8")
        .when(lit(feed.latin1_fallback), "latin1")
        .alias("encoding"),
        when(is_skipped, "skipped")
        .when(is_first_file, "created")
        .otherwise("updated")
        .alias("action"),
        when(status != "ok", status).when(is_skipped, conflict_reason).alias("reason"),
        when(~is_skipped, col("record_count")).alias("record_count"),
    )


def _raise_on_skipped_files(report: DataFrame) -> None:
    skipped_file = report.dropna(subset="reason").orderBy(*DELIVERY_ORDER).first()
    if skipped_file is not None:
        raise BadFile(
            f"{skipped_file.file_name} (delivery {skipped_file.file_id}) cannot be loaded: {skipped_file.reason}"
        )


def _log_outcomes(report: DataFrame) -> None:
    for reason, encoding, file_count in (
        report.groupBy("reason", "encoding").count().collect()
    ):
        if reason:
            logger.warning("Skipping %d files: %s", file_count, reason)
        else:
            logger.log(
                logging.INFO if encoding == "utf-8" else logging.WARNING,
                "Loading %d %s files",
                file_count,
                encoding,
            )
