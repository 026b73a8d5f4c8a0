"""Helpers for persisting intermediate results to shared storage so that they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tarn.sources.filesystem import (
    Location,
    OwnedLocation,
    checkpoint_path,
    escape_glob_path,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Small row groups bound reader memory on wide rows; small pages let filters on sorted columns skip most data.
_SPILL_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.row.count.limit": 2000,
    "parquet.page.size.row.check.min": 1,
}
# LZ4 needs at least one compressed byte for every 255 uncompressed bytes.
_LZ4_MAX_COMPRESSION_RATIO = 255

_scoped_folders: ContextVar[list[OwnedLocation] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    local_folder = OwnedLocation(
        spark, f"file:{tempfile.gettempdir()}/tarn-{uuid.uuid4().hex}"
    )
    local_folder.make_temporary_folder()
    sc.setCheckpointDir(str(local_folder))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedLocation:
    """Create a temporary folder on shared storage that lasts until the application ends."""
    folder = OwnedLocation(spark, f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}")
    folder.make_temporary_folder()
    return folder


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new temporary folder on shared storage and delete it on exit."""
    folder = create_scratch_folder(spark, label)
    try:
        yield str(folder)
    finally:
        folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's ``checkpoint`` and ``spill`` files on exit. Their DataFrames must not be used afterwards."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    folder = shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    checkpointed_df = df.checkpoint()
    _register_in_scope(OwnedLocation.of_checkpoint(checkpointed_df))
    return checkpointed_df


def checkpoint_size_upper_bound(checkpointed_df: DataFrame) -> float:
    """Return an upper bound on a checkpoint's uncompressed size, based on file sizes so that no Spark job runs."""
    spark = checkpointed_df.sparkSession
    if spark.conf.get("spark.io.compression.codec", "lz4") != "lz4":
        return math.inf
    return (
        _LZ4_MAX_COMPRESSION_RATIO
        * Location(spark, checkpoint_path(checkpointed_df)).size()
    )


def spill(
    df: DataFrame, folder: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialise ``df`` like ``checkpoint``, but as Parquet to allow column pruning and predicate pushdown.

    Files are written to ``folder``, or by default to a new folder that lasts as long as the scope or the application.
    """
    spark = df.sparkSession
    path = f"{folder or _register_in_scope(create_scratch_folder(spark, 'spill'))}/rows-{uuid.uuid4().hex}"
    df.write.options(**_SPILL_OPTIONS).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(escape_glob_path(path))


def _register_in_scope(folder: OwnedLocation) -> OwnedLocation:
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder
