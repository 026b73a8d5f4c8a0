"""List files and read their raw bytes on executors.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, decompress files by extension, and
cannot read byte ranges. This module uses Arrow instead, which supports mounted disks, S3, GCS, Azure and HDFS.
"""

import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, timestamp_millis, when
from pyspark.sql.types import StructType

from tarn.sources.filesystem import Location

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_TASK_BYTES = 64 * 1024 * 1024
_MIN_TASK_BYTES = 1024 * 1024
# Opening a file takes about as long as reading and parsing this many bytes.
_OPEN_COST_BYTES = 1024
_PROBE_BYTES = 16 * 1024

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``uri``, ``modified_at`` and ``byte_count`` for the file at ``path``, or for all files directly in it."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(path)
    uri = location.uri

    def fetch_file_metadata(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(uri)
        info_by_uri = {uri: filesystem.get_file_info(base_path)}
        if not info_by_uri[uri].is_file:
            entries = filesystem.get_file_info(pyarrow.fs.FileSelector(base_path))
            info_by_uri = {
                f"{uri}/{quote(entry.base_name)}": entry
                for entry in entries
                if entry.is_file
            }
        yield pa.record_batch(
            {
                "uri": pa.array(list(info_by_uri), pa.string()),
                "modified_at": pa.array(
                    [info.mtime_ns // 10**6 for info in info_by_uri.values()],
                    pa.int64(),
                ),
                "byte_count": pa.array(
                    [info.size for info in info_by_uri.values()], pa.int64()
                ),
            }
        )

    files = spark.range(1, numPartitions=1).mapInArrow(
        fetch_file_metadata, "uri string, modified_at long, byte_count long"
    )
    return files.withColumn("modified_at", timestamp_millis("modified_at"))


def repartition_for_reading(files: DataFrame) -> DataFrame:
    """Repartition rows of ``file`` structs, sizing the task count by the files whose ``uri`` column is not null."""
    read_cost = when(isnotnull("uri"), col("file.byte_count") + _OPEN_COST_BYTES)
    return files.repartition(
        _estimate_task_count(files.select(read_cost.alias("size")))
    )


def read_text(uri: str) -> tuple[str, bool]:
    """Return a file's text without the byte-order mark, and whether it is valid UTF-8. Falls back to Latin-1."""
    with _open(uri) as file:
        content = file.read().removeprefix(BYTE_ORDER_MARK)
    try:
        return content.decode(), True
    except UnicodeDecodeError:
        return content.decode("latin-1"), False


def read_line_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split each ``file`` into line-aligned blocks.

    ``content`` holds the lines that start in the ``block_bytes`` bytes from offset ``block``. The byte-order mark and
    any data appended beyond the file's ``byte_count`` are excluded.
    """

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row_index, 1)
            for batch in batches
            for row_index in range(len(batch))
        ):
            uri, file_size = (
                block["file"].field(name)[0].as_py() for name in ("uri", "byte_count")
            )
            offset = block["block"][0].as_py()
            limit = min(offset + block_bytes, file_size)
            with _open(uri) as file:
                start = _find_line_start(file, offset, limit)
                if start == limit:
                    continue
                content = file.read_at(
                    _find_line_start(file, limit, file_size) - start, start
                )
            content = content if start else content.removeprefix(BYTE_ORDER_MARK)
            yield block.append_column("content", pa.array([content]))

    blocks = files.selectExpr(
        "file", f"explode(sequence(0L, file.byte_count - 1, {block_bytes}L)) AS block"
    )
    num_tasks = _estimate_task_count(files.selectExpr("file.byte_count AS size"))
    return blocks.repartition(num_tasks).mapInArrow(
        read_blocks, StructType([*blocks.schema]).add("content", "binary")
    )


def _estimate_task_count(sizes: DataFrame) -> int:
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    parallelism = sizes.sparkSession.sparkContext.defaultParallelism
    return 1 + max(
        total_bytes // _TASK_BYTES, min(total_bytes // _MIN_TASK_BYTES, parallelism - 1)
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for ``uri``, mapping Hadoop's ``s3a://`` scheme to Arrow's ``s3://``."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the position of the first line start at or after ``offset``, or ``limit`` if there is none before it."""
    if not offset:
        return 0
    for probe_offset in range(offset - 1, limit, _PROBE_BYTES):
        if (
            newline_index := file.read_at(
                min(_PROBE_BYTES, limit - probe_offset), probe_offset
            ).find(b"\n")
        ) >= 0:
            return probe_offset + newline_index + 1
    return limit
