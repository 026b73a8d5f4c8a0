"""Compute document lengths in flat token files, which have no index, only a separator token after each document.

Files of any size are split into blocks by offset. A task reads one block at a time and finds its separators with one
vectorised comparison. That locates every document except the one that starts in an earlier block. A prefix scan over
the block summaries supplies that document's start offset and the number of documents before it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    size,
    zeroifnull,
)

from tarn.operators.joins import broadcast_if_small
from tarn.scratch import checkpoint, spill
from tarn.sources.filesystem import escape_glob_path

_SCAN_ARROW_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "block": pa.int64(),
        "documents": pa.int64(),
        "last_end": pa.int64(),
    }
    | {"file_tokens": pa.int64(), "ends": pa.list_(pa.int32())}
)
_SCAN_SPARK_SCHEMA = "uri string, block long, documents long, last_end long, file_tokens long, ends array<int>"
_TASK_BYTES = 128 * 1024**2


def list_token_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``uri`` and ``bytes`` of files whose names match ``pattern``, without reading them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(escape_glob_path(folder)).selectExpr(
        "_metadata.file_path AS uri", "length AS bytes"
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = 1 << 22,
    scan_width: int = 4096,
) -> DataFrame:
    """Return one row per document in ``files`` (``uri``, ``bytes``), which may be on any filesystem Arrow supports.

    Each row has the file's ``uri``, the zero-based ``doc_index`` and ``first_token`` within the file, and ``n_tokens``
    excluding the separator. ``token_type`` is a NumPy dtype such as ``<u2`` or ``<u4``. Consecutive separators produce
    an empty document. Tokens after a file's last separator form a document that is not ``terminated``, and a trailing
    partial token is ignored. Empty files and rows with nulls are skipped, files are deduplicated by ``uri``, and other
    columns are ignored. ``block_tokens`` and ``scan_width`` are tuning parameters and do not affect the result.
    """
    token_type = np.dtype(token_type)
    if not np.iinfo(token_type).min <= separator <= np.iinfo(token_type).max:
        raise ValueError(f"The separator {separator} is not a value of {token_type}")
    file_tokens = expr(f"max(bytes) DIV {token_type.itemsize}").alias("file_tokens")
    files = checkpoint(
        files.filter("uri IS NOT NULL")
        .groupBy("uri")
        .agg(file_tokens)
        .filter("file_tokens > 0")
    )
    total_bytes = (
        files.agg(F.sum("file_tokens")).first()[0] or 0
    ) * token_type.itemsize
    num_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
    blocks = files.withColumn(
        "block", expr(f"explode(sequence(0L, (file_tokens - 1) DIV {block_tokens}))")
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                start = block["block"] * block_tokens
                tokens = _read_tokens(
                    block["uri"],
                    start,
                    min(block_tokens, block["file_tokens"] - start),
                    token_type,
                )
                ends = np.flatnonzero(tokens == separator)
                if (
                    start + len(tokens) == block["file_tokens"]
                    and tokens[-1] != separator
                ):
                    ends = np.append(ends, len(tokens))
                if len(ends):
                    summary = {
                        "documents": len(ends),
                        "last_end": start + ends[-1],
                        "ends": ends.astype(np.int32),
                    }
                    yield pa.RecordBatch.from_pylist(
                        [block | summary], _SCAN_ARROW_SCHEMA
                    )

    scanned = spill(
        blocks.repartition(num_tasks).mapInArrow(scan_blocks, _SCAN_SPARK_SCHEMA)
    )
    block_offsets = broadcast_if_small(_prefix_scan(scanned.drop("ends"), scan_width))
    return _explode_documents(
        scanned.join(block_offsets, ["uri", "block"]), block_tokens
    )


def _read_tokens(uri: str, start: int, count: int, token_type: np.dtype) -> np.ndarray:
    """Read ``count`` tokens from token offset ``start``. Raises if the file is shorter than its listed size."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        return np.frombuffer(
            file.read_at(count * token_type.itemsize, start * token_type.itemsize),
            token_type,
            count,
        )


def _prefix_scan(blocks: DataFrame, scan_width: int) -> DataFrame:
    """Return, per block, the number of documents that end earlier in its file and the end offset of the last one.

    The scan has two levels, within runs of ``scan_width`` blocks and across runs, so no task holds all the blocks of a
    large file.
    """

    def preceding_window(partition_cols: list[str], order_col: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    blocks = blocks.withColumn("run", expr(f"block DIV {scan_width}"))
    run_window = preceding_window(["uri", "run"], "block")
    file_window = preceding_window(["uri"], "run")
    runs = blocks.groupBy("uri", "run").agg(
        F.sum(F.sum("documents")).over(file_window).alias("run_documents"),
        F.max(F.max("last_end")).over(file_window).alias("run_end"),
    )
    return blocks.join(runs, ["uri", "run"]).select(
        "uri",
        "block",
        (
            zeroifnull("run_documents")
            + zeroifnull(F.sum("documents").over(run_window))
        ).alias("documents_before"),
        coalesce(F.max("last_end").over(run_window), "run_end", lit(-1)).alias(
            "end_before"
        ),
    )


def _explode_documents(blocks: DataFrame, block_tokens: int) -> DataFrame:
    block_start = col("block") * block_tokens
    previous_ends = concat(
        array(col("end_before") - block_start), F.slice("ends", 1, size("ends") - 1)
    )
    bounds = posexplode(
        arrays_zip(previous_ends.alias("previous"), col("ends").alias("end"))
    ).alias("place", "at")
    return blocks.select(
        "uri", "block", "file_tokens", "documents_before", bounds
    ).select(
        "uri",
        (col("documents_before") + col("place")).alias("doc_index"),
        (block_start + col("at.previous") + 1).alias("first_token"),
        (col("at.end") - col("at.previous") - 1).alias("n_tokens"),
        (block_start + col("at.end") < col("file_tokens")).alias("terminated"),
    )
