"""A data lake of named Parquet tables in one directory, where readers always see a complete version of each table.

Spark cannot overwrite a table it is reading, and readers must never see a partial write. A new version is
therefore written as a *staged* table and swapped in by renames. Either the current table is *retired* and replaced, or
the staged table becomes a *patch* whose partitions are moved into it. ``recover`` cleans up after a writer that was
interrupted at any step. A lake supports one writer at a time.

Keyed tables are merge-on-read: ``merge`` appends each batch as a segment, and ``read`` combines the segments.

A run deletes only data it wrote itself. Replaced or dropped data from earlier runs is archived; see ``superseded``.

Working table names start with a digit, which user table names cannot, so they never collide and are not listed.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarn.concurrency import map_concurrently
from tarn.functions.names import column, is_table_name, quote_identifier
from tarn.operators.profile import union_table_results
from tarn.scratch import create_scratch_folder
from tarn.sources.database import SUPERSEDED, Database
from tarn.sources.filesystem import Location
from tarn.sources.segments import SEGMENT, MergeRule, select_segments_to_compact

_MARKER_FILE = "_tarn.lake"

_HIDDEN_PREFIX = "0"
_STAGED_PREFIX = "1staged_"
_RETIRED_PREFIX = "1retired_"
_PATCH_PREFIX = "1patch_"
_WORKING_TABLE_PATTERN = re.compile(
    f"^({_STAGED_PREFIX}|{_RETIRED_PREFIX}|{_PATCH_PREFIX})"
)


class InvalidTableName(ValueError):
    """Raised when a name does not consist of ASCII letters, digits and underscores, or starts with a digit."""


class TableNotFound(LookupError):
    """Raised when a table does not exist in the lake."""


@dataclass(frozen=True)
class HiddenTableName:
    """The name of a job's internal table, which is not listed and cannot collide with user tables."""

    name: str


TableName = str | HiddenTableName


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    database: str
    path: str

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, database: str | None = None
    ) -> "Lake":
        """Open the lake at ``path``, or create one if the directory is empty or missing.

        Without a metastore, the catalog does not persist across sessions, so existing tables are
        re-registered from their directories.
        """
        root_dir = Location(spark, path)
        lake = cls(
            spark,
            database
            or f"lake_{hashlib.sha256(str(root_dir).encode()).hexdigest()[:16]}",
            str(root_dir),
        )
        entries = root_dir.entries()
        if not entries:
            Location(spark, f"{root_dir}/{_MARKER_FILE}").write()
        elif all(entry.name != _MARKER_FILE for entry in entries):
            raise ValueError(f"{path} is not a lake and is not empty")
        if not spark.catalog.databaseExists(lake.database):
            # Skip staged tables: they may be partially written and are never published by another run.
            lake._catalog.create(
                [
                    name
                    for name in lake._catalog.stored_names()
                    if not name.startswith(_STAGED_PREFIX)
                ]
            )
        return lake

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake on shared storage that is deleted on application exit."""
        return cls.open(spark, str(create_scratch_folder(spark, "lake")))

    def reopened(self) -> "Lake":
        """Reopen the lake as a new run would, rebuilding the catalog from storage and owning none of the files."""
        return Lake.open(self.spark, self.path, f"lake_{uuid.uuid4().hex}")

    def tables(self) -> list[str]:
        return sorted(
            filter(
                is_table_name,
                {name.removeprefix(_RETIRED_PREFIX) for name in self._catalog.names()},
            )
        )

    def exists(self, name: TableName) -> bool:
        return any(
            self._catalog.has(prefix + _resolve_table_name(name))
            for prefix in ("", _RETIRED_PREFIX)
        )

    def read(self, name: TableName) -> DataFrame:
        """Read the published table. After an interrupted swap, this is either the complete old or new version."""
        df = self.read_stored(name)
        rule = MergeRule.of(df.schema)
        if rule is None:
            return df
        segments = self.segments(name)
        df = (
            df.filter(column(SEGMENT) == segments[0])
            if len(segments) == 1
            else rule.reduce(df)
        )
        return df.drop(SEGMENT, *rule.notes)

    def read_stored(self, name: TableName) -> DataFrame:
        """Like ``read``, but return a keyed table's unmerged rows from all segments, including metadata columns."""
        name = _resolve_table_name(name)
        if self._catalog.has(_PATCH_PREFIX + name):
            base_df, patch_df = map(
                self._catalog.scan_partitions, (name, _PATCH_PREFIX + name)
            )
            is_replaced = column(base_df.columns[-1]).isin(
                list(self._catalog.partitions(_PATCH_PREFIX + name))
            )
            return base_df.filter(~is_replaced).union(patch_df)
        for candidate in (name, _RETIRED_PREFIX + name):
            if self._catalog.has(candidate):
                return self._catalog.scan(candidate)
        raise TableNotFound(f"The lake has no table {name}")

    def overview(self, without: Collection[str] = ()) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for every table not in ``without``, in a single query."""
        names = [name for name in self.tables() if name not in without]
        row_counts = {
            name: self.read(name).selectExpr("count(*) AS row_count") for name in names
        }
        return (
            union_table_results(row_counts)
            if row_counts
            else self.spark.createDataFrame([], "table_name string, row_count bigint")
        )

    def stage(
        self, name: TableName, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write the next version of a table without making it visible to readers."""
        self.recover(name)
        self._catalog.create_table(
            _STAGED_PREFIX + _resolve_table_name(name), rows, partition_by
        )

    def read_staged(self, name: TableName) -> DataFrame:
        """Read the version written by ``stage``. The result is valid until that version is published."""
        return self._catalog.scan(_STAGED_PREFIX + _resolve_table_name(name))

    def publish(self, name: TableName) -> None:
        """Replace the current version with the staged version."""
        name = _resolve_table_name(name)
        if not self._catalog.has(_STAGED_PREFIX + name):
            raise ValueError(f"No version of {name} is staged")
        table_exists = self._catalog.has(name)
        if table_exists:
            self._catalog.rename(name, _RETIRED_PREFIX + name)
        self._catalog.rename(_STAGED_PREFIX + name, name)
        if table_exists:
            self._catalog.drop(_RETIRED_PREFIX + name)

    def publish_partitions(
        self, name: TableName, including: Iterable[str] = ()
    ) -> None:
        """Overwrite only the staged partitions, and drop any in ``including`` that have no staged rows."""
        name = _resolve_table_name(name)
        staged_table = _STAGED_PREFIX + name
        self._catalog.add_partitions(
            staged_table, set(including) - self._catalog.partitions(staged_table).keys()
        )
        self._catalog.rename(staged_table, _PATCH_PREFIX + name)
        self._apply_patch(name)

    def replace(
        self, name: TableName, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table with ``rows``, which may derive from it, and return the published table."""
        self.stage(name, rows, partition_by)
        self.publish(name)
        return self.read(name)

    def replace_all(
        self, tables: Mapping[TableName, DataFrame], staged: Sequence[TableName] = ()
    ) -> None:
        """Stage ``tables`` concurrently and, once all writes succeed, publish them along with those in ``staged``."""
        map_concurrently(
            self.spark, lambda name: self.stage(name, tables[name]), tables
        )
        map_concurrently(self.spark, self.publish, [*staged, *tables])

    def append(
        self, name: TableName, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        self.recover(name)
        if self.exists(name):
            self._catalog.insert(_resolve_table_name(name), rows)
        else:
            self.replace(name, rows, partition_by)

    def merge(
        self,
        name: TableName,
        rows: DataFrame,
        rule: MergeRule,
        batch_no: int | None = None,
    ) -> None:
        """Upsert ``rows`` (one per key) into a keyed table, creating it if needed.

        Pass a monotonically increasing ``batch_no`` to skip replayed batches.
        """
        self.stage_merge(name, rows, rule, batch_no)()

    def stage_merge(
        self,
        name: TableName,
        rows: DataFrame,
        rule: MergeRule,
        batch_no: int | None = None,
        anew: bool = False,
    ) -> Callable[[], None]:
        """Stage a ``merge``, or a full overwrite if ``anew`` is set, and return a callback that publishes it."""
        self.recover(name)
        if anew or not self.exists(name):
            self._catalog.create_table(
                _STAGED_PREFIX + _resolve_table_name(name),
                rule.as_segment(rows, batch_no or 0),
                SEGMENT,
            )
            return partial(self.publish, name)
        next_segment_no = 1 + int(max(self.segments(name), default=-1))
        if batch_no is not None and batch_no < next_segment_no:
            return lambda: None
        self._catalog.create_table(
            _STAGED_PREFIX + _resolve_table_name(name),
            rule.as_segment(rows, batch_no or next_segment_no),
            SEGMENT,
        )

        def publish_and_compact() -> None:
            # Exclude the new segment from compaction so that it remains available for reporting.
            existing_segment_sizes = self._catalog.partition_sizes(
                _resolve_table_name(name)
            )
            self.publish_partitions(name)
            self._fold(name, select_segments_to_compact(existing_segment_sizes))

        return publish_and_compact

    def segments(self, name: TableName) -> list[str]:
        """Return a keyed table's segment names, oldest first."""
        return sorted(
            {
                value
                for prefix in ("", _PATCH_PREFIX)
                for value in self._catalog.partitions(
                    prefix + _resolve_table_name(name)
                )
            }
        )

    def compact(self, name: TableName) -> None:
        """Compact a keyed table into one segment so that reads avoid a shuffle. Other tables are not compacted."""
        self.recover(name)
        if MergeRule.of(self.read_stored(name).schema):
            self._fold(name, self.segments(name))

    def attach(self, name: TableName, path: str) -> None:
        """Register Parquet data as an external table. The data is not copied, and is not deleted on drop."""
        self._catalog.create_external_table(_resolve_table_name(name), path)

    def create_view(
        self, name: str, table: TableName, condition: str, without: str | None = None
    ) -> None:
        """Create a view of ``table`` filtered by a SQL ``condition``, optionally excluding the column ``without``."""
        projection = f"* EXCEPT ({quote_identifier(without)})" if without else "*"
        self._catalog.create_view(
            _resolve_table_name(name), _resolve_table_name(table), projection, condition
        )

    def drop(self, name: TableName, missing_ok: bool = False) -> None:
        """Drop a table. Its data is deleted if this run wrote it and archived otherwise; see ``superseded``."""
        self.recover(name)
        if self.exists(name):
            self._catalog.drop(_resolve_table_name(name))
        elif not missing_ok:
            raise TableNotFound(f"The lake has no table {name}")

    def superseded(self) -> list[str]:
        """List the archive directories of tables and partitions replaced or dropped by a later run, oldest first.

        They can be read or attached, for example to undo a drop. The lake does not depend on them, and retention is
        left to its owner.
        """
        archive_dir = f"{self.path}/{SUPERSEDED}"
        return sorted(
            f"{archive_dir}/{entry.name}"
            for entry in Location(self.spark, archive_dir).entries()
        )

    def recover(self, *names: TableName) -> None:
        """Recover the named tables (all by default) from an interrupted write and drop their working tables."""
        catalog = self._catalog
        tables = set(map(_resolve_table_name, names))
        for table in tables or {
            _WORKING_TABLE_PATTERN.sub("", name)
            for name in catalog.names() + catalog.stored_names()
        }:
            has_retired, has_patch, has_staged = (
                catalog.has(prefix + table)
                for prefix in (_RETIRED_PREFIX, _PATCH_PREFIX, _STAGED_PREFIX)
            )
            if catalog.has(table):
                catalog.sync_partitions(table)
                if has_retired:
                    catalog.drop(_RETIRED_PREFIX + table)
            elif has_retired:
                catalog.rename(_RETIRED_PREFIX + table, table)
            if has_patch:
                self._apply_patch(table)
            if has_staged or catalog.has_folder(_STAGED_PREFIX + table):
                catalog.drop(_STAGED_PREFIX + table)

    @property
    def _catalog(self) -> Database:
        return Database(self.spark, self.database, self.path)

    def _fold(self, name: TableName, segments: Sequence[str]) -> None:
        if len(segments) > 1:
            stored_df = self.read_stored(name)
            rule = MergeRule.of(stored_df.schema)
            compacted_df = rule.reduce(
                stored_df.filter(column(SEGMENT).isin(segments))
            ).drop(SEGMENT)
            self.stage(name, rule.as_segment(compacted_df, int(segments[-1])), SEGMENT)
            self.publish_partitions(name, including=segments)

    def _apply_patch(self, name: str) -> None:
        self._catalog.take_partitions(name, _PATCH_PREFIX + name)
        self._catalog.drop(_PATCH_PREFIX + name)


def _resolve_table_name(name: TableName) -> str:
    """Validate a table name and return its catalog name. Names are case-insensitive."""
    if isinstance(name, HiddenTableName):
        return _HIDDEN_PREFIX + _resolve_table_name(name.name)
    if not is_table_name(name):
        raise InvalidTableName(f"Not a valid table name: {name!r}")
    return name.lower()
