"""Split large CSV files at record boundaries so that multiple tasks can parse each file in parallel.

A file is first split into blocks at line breaks. A line break may be inside a quoted field, so each block is
evaluated for both initial quote states, and a scan over the resulting flags resolves its actual initial state.
If a block starts inside quotes, its prefix is appended to the previous part; only these prefixes are shuffled. This is
the two-pass scheme in Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019).
"""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.types import StructType

from tarn.functions.csv_text import block_boundary_info
from tarn.operators.joins import broadcast_if_small
from tarn.scratch import spill
from tarn.sources.raw_files import BYTE_ORDER_MARK, read_line_blocks


def strip_byte_order_mark(content: Column) -> Column:
    has_bom = substring(content, 1, len(BYTE_ORDER_MARK)) == lit(BYTE_ORDER_MARK)
    return when(has_bom, substr(content, lit(len(BYTE_ORDER_MARK) + 1))).otherwise(
        content
    )


def split_into_parts(
    files: DataFrame, block_bytes: int, folder: str | None
) -> DataFrame:
    """Split the ``file_bytes`` of each ``file`` into ``content``, with an ordered ``part`` and ``is_first_part``.

    ``is_utf8`` applies to the whole file. If the ``file`` struct has a ``uri``, the bytes are read from that URI
    in parallel instead. Blocks are materialised in ``folder``, so the result is cheap to reread.
    """
    has_uri = "uri" in files.schema["file"].dataType.names
    blocks = (
        read_line_blocks(files, block_bytes)
        if has_uri
        else _split_into_blocks(files, block_bytes)
    )
    annotated_blocks = blocks.withColumn(
        "ends", block_boundary_info(col("content"))
    ).selectExpr(
        "* EXCEPT (ends)",
        "ends.*",
        "is_valid_utf8(string(content)) AS is_utf8",
        "octet_length(content) AS size",
    )
    blocks = spill(annotated_blocks, folder)
    resolved_blocks = blocks.select("file", "block", "content").join(
        broadcast_if_small(_resolve_block_boundaries(blocks.drop("content"))),
        ["file", "block"],
    )

    prefixes = sort_array(
        collect_list(expr("struct(block, string(substr(content, 1, lead)) AS bytes)"))
    )
    part_tails = (
        resolved_blocks.filter(col("lead") > 0)
        .groupBy("file", col("previous_part").alias("block"))
        .agg(array_join(prefixes["bytes"], "").cast("binary").alias("tail"))
    )
    content = concat(substr("content", col("lead") + 1), coalesce("tail", lit(b"")))
    return (
        resolved_blocks.filter("starts_part")
        .join(broadcast_if_small(part_tails), ["file", "block"], "left")
        .select(
            "file",
            col("block").alias("part"),
            "is_first_part",
            "is_utf8",
            content.alias("content"),
        )
    )


def _resolve_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Compute each block's ``starts_part`` flag and ``lead``, the bytes that complete a record of ``previous_part``."""
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    # A block whose final quote state is independent of its initial state resets it; other blocks keep or toggle it.
    reset_count = count_if(col("opens") == col("stays_open")).over(ordered_window)
    ends_in_quotes = (
        count_if("opens").over(Window.partitionBy("file", "settled").orderBy("block"))
        % 2
        == 1
    )
    # The first part is the one containing the header; it is empty only if the file has no records.
    sort_key = struct((~col("has_record")).alias("is_empty"), "block")
    return (
        blocks.withColumn("settled", reset_count)
        .withColumn("ends_inside", ends_in_quotes)
        .withColumn(
            "lead",
            when(lag("ends_inside").over(ordered_window), col("lead")).otherwise(0),
        )
        .withColumn("starts_part", col("lead") < col("size"))
        .select(
            "file",
            "block",
            "lead",
            "starts_part",
            F.max(when(col("starts_part"), col("block")))
            .over(preceding_window)
            .alias("previous_part"),
            (sort_key == F.min(sort_key).over(file_window)).alias("is_first_part"),
            bool_and("is_utf8").over(file_window).alias("is_utf8"),
        )
    )


def _split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split each file's bytes into blocks at line breaks.

    A file stored as a single value must be read by one task, but that task only copies byte ranges.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(row_index, 1)
            for batch in batches
            for row_index in range(len(batch))
        ):
            content = file["file_bytes"][0].as_py()
            offsets = [
                len(BYTE_ORDER_MARK) if content.startswith(BYTE_ORDER_MARK) else 0
            ]
            while line_start := content.find(b"\n", offsets[-1] + block_bytes, -1) + 1:
                offsets.append(line_start)
            for start, end in pairwise([*offsets, len(content)]):
                block = pa.array([content[start:end]], file["file_bytes"].type)
                yield pa.record_batch(
                    {"file": file["file"], "block": [start], "content": block}
                )

    schema = (
        StructType([files.schema["file"]]).add("block", "long").add("content", "binary")
    )
    return files.mapInArrow(split_files, schema).repartition("file", "block")
