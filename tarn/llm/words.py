"""Tokenize texts into 64-bit word hashes directly from Arrow buffers, without creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
)

from tarn.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    chain,
    mix64,
    lengths_to_offsets,
    explode_indices,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are processed in chunks to keep intermediate arrays small enough for the CPU cache.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 11

# Matches a character from a script written without spaces, or non-ASCII punctuation.
_CJK_OR_SEPARATOR_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. The hashes of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def ngrams(self, n: int) -> "Words":
        """Return the hashes of all word n-grams within each text."""
        ngram_hashes = self.hashes
        for shift in range(1, n):
            ngram_hashes = chain(ngram_hashes[:-1], self.hashes[shift:])
        text_idx = self.owners
        within_text = text_idx[: len(ngram_hashes)] == text_idx[n - 1 :]
        return Words(
            ngram_hashes[within_text],
            lengths_to_offsets(np.maximum(self.lengths - n + 1, 0)),
        )


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. A null text yields no words."""
    data, offsets = to_byte_buffer(texts)
    data = data | (_in_range(data, "A", "Z").view(np.uint8) * np.uint8(32))
    starts, ends = _find_runs(
        (data != ord(" ")) & ~_in_range(data, "\t", "\r"), offsets
    )
    return Words(_hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def tokenize_and_stem(texts: pa.Array, stem_bytes: Iterable[int] = ()) -> list[Words]:
    """Return lowercase alphanumeric tokens in any script, then their prefix stems for each length in ``stem_bytes``.

    The texts must be valid UTF-8; see ``valid_text``.
    """
    data, offsets = to_byte_buffer(normalize_texts(texts))
    starts, ends = _find_runs(
        _in_range(data, "a", "z") | _in_range(data, "0", "9") | (data > 127), offsets
    )
    word_offsets = np.searchsorted(starts, offsets)
    word_and_stem_ends = [
        ends,
        *(np.minimum(ends, starts + length) for length in stem_bytes),
    ]
    return [
        Words(_hash_spans(data, starts, span_ends), word_offsets)
        for span_ends in word_and_stem_ends
    ]


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase, replace non-ASCII punctuation with spaces, and add spaces around Chinese and Japanese characters."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), _CJK_OR_SEPARATOR_PATTERN, r" \1 "
    )


def valid_text(col_name: str = "text") -> Column:
    """Return the column aliased as ``text``, with invalid UTF-8 bytes converted to replacement characters."""
    return make_valid_utf8(col(col_name).cast("string")).alias("text")


def word_count(col_name: str = "text") -> Column:
    """Count whitespace-separated words, returning 0 for a null text."""
    return coalesce(regexp_count(col_name, lit(WORD_PATTERN)), lit(0)).cast("long")


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of ``text``. A text larger than ``CHUNK_BYTES`` gets its own chunk."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, CHUNK_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


def chunked_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to texts one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in text_chunks([pa.record_batch({"text": texts})])
            ]
        )

    return arrow_udf(apply, return_type)


def _in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in full, in 8-byte blocks. Most words fit in the first block."""
    block_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = (
        mix64(block_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )

    long_spans = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx, block_idx = explode_indices(num_extra_blocks)
    span_idx = long_spans[span_idx]
    byte_offsets = 8 * (block_idx + 1)
    blocks = (
        block_view[starts[span_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        chain(mix64(blocks), byte_offsets.view(np.uint64)),
        lengths_to_offsets(num_extra_blocks),
    )
    return hashes
