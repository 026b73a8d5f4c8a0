"""Vectorized parsing of CSV texts into records and fields, one Arrow batch at a time.

Fields are comma-delimited and records end with LF or CRLF; empty lines are skipped. A field that starts with a
double quote runs to its closing quote and may contain commas, line breaks and doubled quotes. Other quotes and
backslashes are literal characters, and whitespace is not trimmed.

Spark's CSV reader is not used because it requires one schema per scan, cannot distinguish a file truncated inside
quotes from a complete one, and reads a multiline file in a single task. Regular expressions in the
JVM would work, but are several times slower than the array operations here.
"""

import re
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from tarn.functions import text_values
from tarn.functions.text_values import ValueKind, infer_kinds

# Values parsed as null, quoted or not. These match the defaults of pandas.read_csv.
MISSING_VALUES = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
# Appended to each text so it cannot run into the next. It forms its own line or closes an unterminated quoted field.
_END_SENTINEL = '\r\n."\n'
# Intermediate arrays are several times the size of the input, so batches are processed in chunks of about this size.
# Each chunk is yielded to Spark before the next is parsed, so a whole batch's records are never in memory at once.
_PIECE_BYTES = 2 * 1024 * 1024

# Takes a file URI and returns the decoded text and whether the file was valid UTF-8.
Reader = Callable[[str], tuple[str, bool]]

# Pickle these modules by value so executors do not need the package installed.
for _module in (sys.modules[__name__], text_values):
    cloudpickle.register_pickle_by_value(_module)


def split_csv(
    text: Column,
    has_header: Column,
    records: bool,
    profile: bool,
    read: Reader | None = None,
    goes_on: Column | bool = False,
) -> Column:
    """Parse a CSV text, which must not be null, into a summary struct.

    The struct contains ``header`` (null if absent), ``open_quote`` (the text ends inside quotes), ``record_count``,
    ``widest`` (the maximum field count of a data record) and ``widest_records`` (how many have that count).
    Optionally it adds the data ``records`` as arrays of values, and per-column ``kinds`` and ``value_counts``.

    With ``read``, ``text`` is a file URI (null is treated as empty) and the struct starts with ``is_utf8``. Files are
    then read inside the UDF, a few at a time, so their bytes never pass through Spark.

    Without ``read``, a text may arrive as chunks of its UTF-8 bytes, in consecutive rows of one task. The struct is
    null in rows where ``goes_on`` is true, and describes the whole text in the row of the last chunk.
    """
    schema = "header array<string>, open_quote boolean, record_count bigint, widest int, widest_records bigint"
    if records:
        schema += ", records array<array<string>>"
    if profile:
        schema += ", kinds array<int>, value_counts array<bigint>"

    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, has_headers, is_partial in _reassemble_chunks(batches):
            parsed = _describe(
                texts, has_headers.to_numpy(zero_copy_only=False), records, profile
            )
            yield pa.StructArray.from_arrays(
                parsed.flatten(), parsed.type.names, mask=is_partial
            )

    def read_and_parse(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for uris, has_headers in batches:
            header_flags = has_headers.to_numpy(zero_copy_only=False)
            for row_slice, texts, is_utf8 in _read_chunks(uris, read):
                parsed = _describe(texts, header_flags[row_slice], records, profile)
                yield pa.StructArray.from_arrays(
                    [is_utf8, *parsed.flatten()], ["is_utf8", *parsed.type.names]
                )

    udf = (
        arrow_udf(read_and_parse, f"is_utf8 boolean, {schema}")
        if read
        else arrow_udf(parse_batches, schema)
    )
    args = (
        (text, has_header) if read else (text.cast("binary"), has_header, lit(goes_on))
    )
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for every filter on the result.
    return udf.asNondeterministic()(*args)


def block_boundary_info(block: Column) -> Column:
    """Return a struct of boundary metadata for a line-aligned block of bytes whose initial quote state is unknown.

    ``opens`` and ``stays_open`` indicate whether the block ends inside quotes when it starts outside or inside
    them, respectively. In the latter case its first ``lead`` bytes complete the previous record. ``has_record`` is
    false if the block contains only empty lines.
    """

    @arrow_udf("opens boolean, stays_open boolean, lead int, has_record boolean")
    def scan_blocks(blocks: pa.Array) -> pa.Array:
        fields = {
            "opens": pa.bool_(),
            "stays_open": pa.bool_(),
            "lead": pa.int32(),
            "has_record": pa.bool_(),
        }
        return pa.array(
            [_scan_block_boundaries(content.as_py()) for content in blocks],
            pa.struct(fields),
        )

    return scan_blocks.asNondeterministic()(block)


def _reassemble_chunks(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """Yield sub-batches with each text reassembled in the row of its last chunk, leaving its other rows empty."""
    pending = []
    for chunks, has_headers, goes_on in batches:
        sub_batch_ids = np.cumsum(pc.binary_length(chunks).to_numpy()) // _PIECE_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(sub_batch_ids, prepend=-1)), len(chunks)]
        ):
            contents, is_partial = (
                column[start:end].to_numpy(zero_copy_only=False)
                for column in (chunks, goes_on)
            )
            texts = [b""] * len(contents)
            for row_idx, content in enumerate(contents):
                pending.append(content)
                if not is_partial[row_idx]:
                    texts[row_idx], pending = b"".join(pending), []
            texts = pa.array(texts, pa.binary()).view(pa.string())
            yield texts, has_headers[start:end], goes_on[start:end]


def _read_chunks(
    uris: pa.Array, read: Reader
) -> Iterator[tuple[slice, pa.Array, pa.Array]]:
    """Read files in groups, yielding each group's slice of ``uris``, decoded texts and UTF-8 validity flags."""
    files, buffered_size = [], 0
    for end, uri in enumerate(uris.to_pylist(), start=1):
        files.append(("", None) if uri is None else read(uri))
        buffered_size += len(files[-1][0])
        if buffered_size >= _PIECE_BYTES or end == len(uris):
            texts, is_utf8 = map(pa.array, zip(*files), (pa.string(), pa.bool_()))
            files, buffered_size = [], 0
            yield slice(end - len(texts), end), texts, is_utf8


def _scan_block_boundaries(block: bytes) -> tuple[bool, bool, int, bool]:
    quote_prefixed = np.frombuffer(b'"' + block + _END_SENTINEL.encode(), np.uint8)
    unquoted_bounds = _quotes(quote_prefixed[1:])[0]
    quoted_bounds = _quotes(quote_prefixed)[0] - 1
    line_ends = np.flatnonzero(quote_prefixed[1:] == _LF)
    record_end = line_ends[~_is_inside_quotes(quoted_bounds, line_ends)][0]
    opens, stays_open = (
        bool(_is_inside_quotes(bounds, len(block)))
        for bounds in (unquoted_bounds, quoted_bounds)
    )
    return (
        opens,
        stays_open,
        min(int(record_end) + 1, len(block)),
        bool(re.search(rb"[^\r\n]|\r(?!\n)", block)),
    )


def _describe(
    texts: pa.Array, has_header: np.ndarray, with_records: bool, with_profile: bool
) -> pa.StructArray:
    lines, text_idx, is_record, open_quote = _parse_lines(texts)
    line_idx = np.flatnonzero(is_record)
    text_idx = text_idx[line_idx]
    is_header = (np.diff(text_idx, prepend=-1) > 0) & has_header[text_idx]
    header_idx = np.full(len(texts), -1)
    header_idx[text_idx[is_header]] = line_idx[is_header]

    line_idx = line_idx[~is_header]
    text_idx = text_idx[~is_header]
    record_count = np.bincount(text_idx, minlength=len(texts))
    widths = lines.value_lengths().to_numpy()[line_idx]
    widest = np.zeros(len(texts), np.int32)
    np.maximum.at(widest, text_idx, widths)
    result = {
        "header": lines.take(pa.array(header_idx, mask=header_idx < 0)),
        "open_quote": open_quote,
        "record_count": record_count,
        "widest": widest,
        "widest_records": np.bincount(
            text_idx[widths == widest[text_idx]], minlength=len(texts)
        ),
    }
    if with_records or with_profile:
        fields = lines.take(line_idx).flatten()
        values = pc.if_else(pc.is_in(fields, pa.array(MISSING_VALUES)), None, fields)
    if with_records:
        result["records"] = _to_list_array(_to_list_array(values, widths), record_count)
    if with_profile:
        result |= _profile(infer_kinds(values), widths, text_idx, widest)
    return pa.StructArray.from_arrays(list(result.values()), list(result))


def _parse_lines(
    texts: pa.Array,
) -> tuple[pa.ListArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's fields, source text index and ``is_record`` flag, and each text's ``open_quote`` flag."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), _END_SENTINEL, "")
    text_end = np.cumsum(pc.binary_length(terminated).to_numpy()) - 1
    data = np.frombuffer(terminated.buffers()[2], np.uint8, text_end[-1] + 1)
    quote_bounds, syntax_quotes = _quotes(data)

    separators = np.flatnonzero((data == _COMMA) | (data == _LF))
    separators_per_span = np.diff(
        np.searchsorted(separators, quote_bounds), prepend=0, append=len(separators)
    )
    field_end = separators[
        np.repeat(np.arange(len(separators_per_span)) % 2 == 0, separators_per_span)
    ]
    last_field = np.flatnonzero(data[field_end] == _LF)
    line_end = field_end[last_field]
    has_cr = data[line_end - 1] == _CR

    is_content = np.ones(len(data), bool)
    for syntax_positions in (field_end, line_end[has_cr] - 1, syntax_quotes):
        is_content[syntax_positions] = False
    length = np.diff(field_end, prepend=-1) - 1
    length[last_field] -= has_cr
    np.subtract.at(length, np.searchsorted(field_end, syntax_quotes), 1)
    fields = pa.StringArray.from_buffers(
        len(length), pa.py_buffer(_offsets(length)), pa.py_buffer(data[is_content])
    )

    text_idx = np.searchsorted(text_end, line_end)
    is_record = (np.diff(line_end, prepend=-1) > 1 + has_cr) & (
        line_end != text_end[text_idx]
    )
    open_quote = _is_inside_quotes(quote_bounds, text_end - 1)
    return (
        _to_list_array(fields, np.diff(last_field, prepend=-1)),
        text_idx,
        is_record,
        open_quote,
    )


def _quotes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the alternating start and end positions of quoted spans, and the positions of non-literal quotes.

    Consecutive quotes are processed as runs. An even-length run leaves the quote state unchanged. An odd-length run
    after a separator toggles it; any other odd-length run closes a span or is literal, so it always ends unquoted.
    """
    quotes = np.flatnonzero(data == _QUOTE)
    first_in_run = np.flatnonzero(data[quotes - 1] != _QUOTE)
    run_start = quotes[first_in_run]
    run_length = np.diff(first_in_run, append=len(quotes))
    after_separator = (data[run_start - 1] == _COMMA) | (data[run_start - 1] == _LF)
    is_odd = run_length % 2 == 1
    toggle_count = np.cumsum(is_odd)
    open_after = (
        toggle_count - np.maximum.accumulate(toggle_count * (is_odd & ~after_separator))
    ) % 2 == 1
    open_before = np.roll(open_after, 1)
    literal_count = np.select(
        [open_before, after_separator],
        [run_length // 2, (run_length - 1) // 2],
        run_length,
    )
    return (
        run_start[open_before != open_after],
        quotes[quotes >= np.repeat(run_start + literal_count, run_length)],
    )


def _is_inside_quotes(
    quote_bounds: np.ndarray, positions: np.ndarray | int
) -> np.ndarray:
    return np.searchsorted(quote_bounds, positions) % 2 == 1


def _profile(
    kinds: np.ndarray, widths: np.ndarray, text_idx: np.ndarray, widest: np.ndarray
) -> dict[str, pa.Array]:
    """Aggregate value kinds and non-null counts by text and column position."""
    group_idx = np.arange(len(kinds)) + np.repeat(
        _offsets(widest)[text_idx] - _offsets(widths)[:-1], widths
    )
    kind_masks = np.zeros(widest.sum(), np.int32)
    for kind in np.unique(kinds):
        kind_masks[group_idx[kinds == kind]] |= kind
    counts = np.bincount(
        group_idx[kinds != ValueKind.MISSING.value], minlength=len(kind_masks)
    )
    return {
        "kinds": _to_list_array(kind_masks, widest),
        "value_counts": _to_list_array(counts, widest),
    }


def _to_list_array(items: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(_offsets(sizes), items)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], sizes], dtype=np.int32).cumsum(dtype=np.int32)
