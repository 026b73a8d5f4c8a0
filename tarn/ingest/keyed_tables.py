"""Keyed tables loaded from CSV files.

Each table has one column per header name plus a ``_source`` lineage column, which holds the row's source delivery
and record number and the ``first`` delivery that contained its key. Rows are ranked by ``_source``, so deduplication
does not depend on how deliveries were split across runs. Column information needed by later runs is stored in the
schema metadata, so it is published together with the rows.

A load appends its deduplicated records as a segment. Existing rows are rewritten only if a column must be widened.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tarn.concurrency import map_concurrently
from tarn.functions.names import column, distinct_column_names
from tarn.functions.rows import KEY_HASH
from tarn.functions.text_values import convert, compatible_kinds, parse, narrowest_type
from tarn.ingest.feeds import Feed
from tarn.operators.profile import union_table_results
from tarn.sources.dataset import DELIVERY_COLUMNS
from tarn.sources.lake import Lake
from tarn.sources.segments import SEGMENT, MergeRule

SOURCE = "_source"

_DELIVERY_FIELDS = "arrived_at timestamp, file_id bigint"
_SOURCE_TYPE = (
    f"struct<{_DELIVERY_FIELDS}, record_no bigint, first struct<{_DELIVERY_FIELDS}>>"
)


@dataclass(frozen=True)
class TableShape:
    """Table schema metadata: the value kinds per header name, in column order, and the delivery that created the table.

    ``created_by`` is that delivery's ID and ``created_at`` is its arrival time, in microseconds since the Unix epoch.
    """

    kinds: Mapping[str, int]
    folder: str
    created_by: int
    created_at: int

    @classmethod
    def of(cls, schema: StructType) -> "TableShape | None":
        """Read the shape from a stored table's schema, or return None if the table was not loaded from a feed."""
        if SOURCE not in schema.names or "created_at" not in schema[SOURCE].metadata:
            return None
        metadata = schema[SOURCE].metadata
        kinds = dict(zip(metadata["header"], metadata["kinds"]))
        return cls(
            kinds, metadata["folder"], metadata["created_by"], metadata["created_at"]
        )

    @property
    def metadata(self) -> dict:
        kinds = [int(column_kinds) for column_kinds in self.kinds.values()]
        return {**vars(self), "header": list(self.kinds), "kinds": kinds}

    @property
    def types(self) -> dict[str, str]:
        return {name: narrowest_type(kinds) for name, kinds in self.kinds.items()}

    @property
    def column_names(self) -> dict[str, str]:
        """Map header names to stored column names. They differ only where Spark cannot use the header name."""
        return dict(
            zip(
                self.kinds,
                distinct_column_names(list(self.kinds), [SOURCE, SEGMENT, KEY_HASH]),
            )
        )

    def begins_before(self, other: "TableShape") -> bool:
        return (self.created_at, self.created_by) < (other.created_at, other.created_by)

    def widened(self, new_kinds: Mapping[str, int]) -> "TableShape":
        return replace(
            self,
            kinds={
                name: compatible_kinds(kinds | new_kinds[name])
                for name, kinds in self.kinds.items()
            },
        )


def latest_record_rule(keys: Sequence[str]) -> MergeRule:
    """Build a merge rule that keeps each key's first record from its latest delivery, based on ``_source``.

    A reloaded record overwrites its stored version, whose text may have been reformatted by a narrower type.
    """
    precedence = [f"{SOURCE}.arrived_at", f"{SOURCE}.file_id", f"-{SOURCE}.record_no"]
    return MergeRule(keys, precedence, {f"{SOURCE}.first": f"min({SOURCE}.first)"})


def stage_merge(
    lake: Lake, table: str, records: DataFrame, shape: TableShape, feed: Feed
) -> Callable[[], None]:
    """Stage a merge of ``records`` into a table and return a callback that publishes it.

    ``records`` must have one row per key, with ``_source`` and with ``fields`` in sorted header order. An existing
    table with different header names is overwritten.
    """
    rule = latest_record_rule(
        [shape.column_names[name] for name in feed.key_of(table)] or [SOURCE]
    )
    df = _cast_records(records, shape, feed)
    lake.recover(table)
    stored_shape = (
        TableShape.of(lake.read_stored(table).schema) if lake.exists(table) else None
    )
    if (
        stored_shape
        and stored_shape != shape
        and stored_shape.kinds.keys() == shape.kinds.keys()
    ):
        # All of a table's files must have the same types, so widening a column requires a full rewrite.
        stored_df = read_columns(lake.read(table), shape.types, [SOURCE]).toDF(
            *df.columns
        )
        df = rule.reduce(
            rule.as_segment(stored_df, 0).union(rule.as_segment(df, 1))
        ).drop(SEGMENT)
    return lake.stage_merge(
        table, df.withMetadata(SOURCE, shape.metadata), rule, anew=stored_shape != shape
    )


def drop_lineage(table: DataFrame) -> DataFrame:
    """Drop ``_source`` from a table loaded from a feed. In other tables, a column of that name is user data."""
    return table.drop(SOURCE) if TableShape.of(table.schema) else table


def read_columns(
    table: DataFrame, types: Mapping[str, str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select columns by exact header name, cast to ``types``, followed by ``passthrough_columns`` unchanged.

    Missing columns and values that do not fit the target type become null.
    """
    shape = TableShape.of(table.schema)
    stored_types = dict(table.dtypes)
    stored_names = (
        shape.column_names if shape else {name: name for name in table.columns}
    )
    cast_exprs = [
        (
            convert(
                column(stored_names[name]), stored_types[stored_names[name]], data_type
            )
            if name in stored_names
            else _null(data_type)
        )
        for name, data_type in types.items()
    ]
    return table.select(*cast_exprs, *passthrough_columns).toDF(
        *types, *passthrough_columns
    )


def read_feed(
    lake: Lake,
    feed: Feed,
    types: Mapping[str, str],
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Union the tables loaded from ``feed``, optionally restricted to ``tables``.

    The result has ``table_name``, the columns in ``types`` (see ``read_columns``) and ``_source``.
    """
    table_names = lake.tables() if tables is None else tables
    dfs_by_table = {}
    for name, df in zip(
        table_names, map_concurrently(lake.spark, lake.read, table_names)
    ):
        shape = TableShape.of(df.schema)
        if shape is not None and shape.folder == feed.folder:
            dfs_by_table[name] = read_columns(df, types, [SOURCE])
    if dfs_by_table:
        return union_table_results(dfs_by_table)
    schema = {"table_name": "string", **types, SOURCE: _SOURCE_TYPE}
    return lake.spark.range(0).select(*map(_null, schema.values())).toDF(*schema)


def read_as_rows(table: DataFrame, layout: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Convert a table to the schema the analyses expect; ``layout`` maps each column to its header name and type.

    The analyses use ``row_ord`` only as a tiebreaker. Here it is a struct that sorts in delivery order. Uploaded
    tables have no delivery order, so they fall back to a hash of the values.
    """
    if TableShape.of(table.schema):
        df = read_columns(table, dict(layout.values()), [SOURCE]).toDF(*layout, SOURCE)
        sort_keys = [
            col(f"{SOURCE}.{name}") for name in ("arrived_at", "file_id", "record_no")
        ]
    else:
        delivery_types = dict(zip(DELIVERY_COLUMNS, ("bigint", "timestamp")))
        df = read_columns(table, dict(layout.values()) | delivery_types).toDF(
            *layout, *DELIVERY_COLUMNS
        )
        sort_keys = [col("loaded_at"), lit(0), coalesce("row_ord", xxhash64(*layout))]
    row_ord = struct(*sort_keys).cast(f"struct<{_DELIVERY_FIELDS}, record_no bigint>")
    return df.select(row_ord.alias("row_ord"), sort_keys[0].alias("loaded_at"), *layout)


def _cast_records(records: DataFrame, shape: TableShape, feed: Feed) -> DataFrame:
    positions = {name: index for index, name in enumerate(sorted(shape.kinds))}

    def cast_field(name: str, data_type: str) -> Column:
        if feed.declared_types:
            return parse(expr(f"fields[{positions[name]}]"), data_type)
        # An inferred type fits every value, so the format does not need to be validated again.
        return expr(f"CAST(fields[{positions[name]}] AS {data_type})")

    cast_exprs = [
        cast_field(name, data_type) for name, data_type in shape.types.items()
    ]
    return records.select(*cast_exprs, SOURCE).toDF(
        *shape.column_names.values(), SOURCE
    )


def _null(data_type: str) -> Column:
    return lit(None).cast(data_type)
