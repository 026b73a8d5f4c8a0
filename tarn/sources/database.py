"""Catalog operations for a lake: one database whose managed Parquet tables share a root directory.

Dropping a managed table or partition deletes its files. That is allowed only for data written by this process. Data
from an earlier run is also removed from the catalog, but is archived under ``SUPERSEDED``, where it remains readable.
"""

import json
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarn.concurrency import map_concurrently
from tarn.functions.literals import sql_text
from tarn.functions.names import columns, is_table_name, quote_identifier
from tarn.scratch import working_folder
from tarn.sources.filesystem import Location, OwnedLocation, escape_glob_path

SUPERSEDED = "_superseded.d"

# Stores a partitioned table's schema (partition column last), since there may be no data file to infer it from.
_PARTITIONED_SCHEMA = "_partitioned.json"
_PARTITION_FOLDERS = "*=*"
_WHOLE_TABLE = ""

# Maps each qualified table name to what this process wrote: ``_WHOLE_TABLE`` or individual partition directories.
_tables_written_by_process: dict[str, set[str]] = {}


@dataclass(frozen=True)
class Database:
    spark: SparkSession
    name: str
    path: str

    def create(self, existing_tables: list[str]) -> None:
        """Create the database and register ``existing_tables``, whose directories are already under its path."""
        create_sql = f"CREATE DATABASE {quote_identifier(self.name)} LOCATION "
        if not existing_tables:
            self.spark.sql(create_sql + sql_text(self.path))
            return
        # A rename moves the directory only for managed tables, and those can only be created in an empty
        # directory. Create each table in a temporary location, then point it at its existing data.
        with working_folder(self.spark, "catalog") as temp_dir:
            self.spark.sql(create_sql + sql_text(temp_dir))
            map_concurrently(self.spark, self._register, existing_tables)
            self.spark.sql(
                f"ALTER DATABASE {quote_identifier(self.name)} SET LOCATION {sql_text(self.path)}"
            )

    def names(self, object_type: str = "TABLES") -> list[str]:
        rows = self.spark.sql(
            f"SHOW {object_type} IN {quote_identifier(self.name)}"
        ).collect()
        return sorted(name for _, name, is_temporary in rows if not is_temporary)

    def stored_names(self) -> list[str]:
        """List the tables that have a directory, whether or not they are registered in the catalog."""
        entries = Location(self.spark, self.path).entries()
        return [
            entry.name
            for entry in entries
            if entry.is_folder and is_table_name(f"_{entry.name}")
        ]

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def has_folder(self, table: str) -> bool:
        return Location(self.spark, self._folder(table)).exists()

    def scan(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def create_table(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write ``df`` as a new table whose directory must not exist. Partial output is removed on failure."""
        table_dir = OwnedLocation(self.spark, self._folder(table))
        try:
            df.write.saveAsTable(
                self._qualified(table), "parquet", partitionBy=partition_by
            )
        except Exception:
            table_dir.remove()
            raise
        _tables_written_by_process[self._qualified(table)] = {_WHOLE_TABLE}
        if partition_by:
            fields = sorted(
                df.schema.toNullable(), key=lambda field: field.name == partition_by
            )
            self._schema_file(table).write(StructType(fields).json())

    def create_external_table(self, table: str, path: str) -> None:
        self.spark.catalog.createTable(self._qualified(table), path, "parquet")
        if any(
            entry.is_folder
            for entry in Location(self.spark, path).entries(_PARTITION_FOLDERS)
        ):
            self.spark.catalog.recoverPartitions(self._qualified(table))

    def create_view(
        self, view: str, table: str, projection: str, condition: str
    ) -> None:
        query = f"SELECT {projection} FROM {self._qualified(table)} WHERE {condition}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(view)} AS {query}")

    def insert(self, table: str, df: DataFrame) -> None:
        # A micro-batch has its own session, which may have stale metadata for an earlier table with this name.
        df.sparkSession.catalog.refreshTable(self._qualified(table))
        target_cols = columns(self.spark.table(self._qualified(table)).columns)
        df.select(*target_cols).write.insertInto(self._qualified(table))

    def rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER {self._kind(table)} {self._qualified(table)} RENAME TO {self._qualified(new_name)}"
        )
        _tables_written_by_process[self._qualified(new_name)] = (
            _tables_written_by_process.pop(self._qualified(table), set())
        )
        self.sync_partitions(new_name)

    def drop(self, table: str) -> None:
        """Drop a table or view, or clean up the directory of a table that was never registered in the catalog."""
        object_type = self._kind(table)
        self._keep_earlier_data(table, {_WHOLE_TABLE})
        self.spark.sql(f"DROP {object_type} IF EXISTS {self._qualified(table)}")
        _tables_written_by_process.pop(self._qualified(table), None)

    def partitions(self, table: str) -> dict[str, str]:
        """Return a mapping from partition value to directory name."""
        entries = Location(self.spark, self._folder(table)).entries(_PARTITION_FOLDERS)
        return {unquote(entry.name.partition("=")[2]): entry.name for entry in entries}

    def partition_sizes(self, table: str) -> dict[str, int]:
        partition_dirs = self.partitions(table).items()
        return {
            value: Location(self.spark, f"{self._folder(table)}/{dir_name}").size()
            for value, dir_name in partition_dirs
        }

    def scan_partitions(self, table: str) -> DataFrame:
        """Read a partitioned table directly from storage, bypassing possibly stale catalog metadata."""
        schema = self._partitioned_schema(table)
        df = self.spark.read.schema(schema).parquet(
            escape_glob_path(self._folder(table))
        )
        return df.withMetadata(schema[-1].name, schema[-1].metadata)

    def add_partitions(self, table: str, values: set[str]) -> None:
        if values:
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table)} ADD {' '.join(self._specs(table, values))}"
            )

    def take_partitions(self, table: str, source: str) -> None:
        """Move the partitions of ``source`` into ``table``, replacing any with the same value.

        An empty source partition drops the matching target partition. Safe to retry if interrupted.
        """
        partition_dirs = self.partitions(source)
        if partition_dirs:
            self._keep_earlier_data(table, set(partition_dirs.values()))
            partition_specs = ", ".join(self._specs(table, set(partition_dirs)))
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table)} DROP IF EXISTS {partition_specs}"
            )
        for dir_name in partition_dirs.values():
            partition = Location(self.spark, f"{self._folder(source)}/{dir_name}")
            if partition.size():
                partition.move_to(f"{self._folder(table)}/{dir_name}")
                if _WHOLE_TABLE in self._own(source):
                    self._own(table).add(dir_name)
        self.sync_partitions(table)

    def sync_partitions(self, table: str) -> None:
        """Sync partition metadata with storage, since the catalog does not track moved directories."""
        if self._schema_file(table).exists():
            self.spark.sql(f"REPAIR TABLE {self._qualified(table)} SYNC PARTITIONS")

    def _qualified(self, table: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def _folder(self, table: str) -> str:
        return f"{self.path}/{table}"

    def _kind(self, table: str) -> str:
        return (
            "TABLE"
            if self.has_folder(table) or table not in self.names("VIEWS")
            else "VIEW"
        )

    def _own(self, table: str) -> set[str]:
        return _tables_written_by_process.setdefault(self._qualified(table), set())

    def _keep_earlier_data(self, table: str, subpaths: set[str]) -> None:
        """Archive any of the table's ``subpaths`` not written by this process, so a drop does not delete them."""
        owned_subpaths = self._own(table)
        if _WHOLE_TABLE in owned_subpaths:
            return
        archive_dir = f"{self.path}/{SUPERSEDED}/{datetime.now(timezone.utc):%Y-%m-%dT%H%M%S.%fZ}~{table}"
        for subpath in subpaths - owned_subpaths:
            source_dir = Location(self.spark, f"{self._folder(table)}/{subpath}")
            if source_dir.exists():
                source_dir.move_to(f"{archive_dir}/{subpath}")

    def _schema_file(self, table: str) -> Location:
        return Location(self.spark, f"{self._folder(table)}/{_PARTITIONED_SCHEMA}")

    def _partitioned_schema(self, table: str) -> StructType:
        return StructType.fromJson(json.loads(self._schema_file(table).read()))

    def _specs(self, table: str, values: set[str]) -> list[str]:
        partition_col = quote_identifier(self._partitioned_schema(table).names[-1])
        return [f"PARTITION ({partition_col} = {sql_text(value)})" for value in values]

    def _register(self, table: str) -> None:
        if self._schema_file(table).exists():
            # Unlike CREATE TABLE, saveAsTable preserves column metadata.
            schema = self._partitioned_schema(table)
            empty_df = self.spark.createDataFrame([], schema).limit(0)
            empty_df.write.saveAsTable(
                self._qualified(table), "parquet", partitionBy=schema.names[-1]
            )
        else:
            schema = self.spark.read.parquet(
                escape_glob_path(self._folder(table))
            ).schema
            self.spark.catalog.createTable(
                self._qualified(table), source="parquet", schema=schema
            )
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} SET LOCATION {sql_text(self._folder(table))}"
        )
        self.sync_partitions(table)
