"""Distributed lookup of corpus-wide n-gram counts for blocks of texts, without materializing the full model.

Each block sends each shard one request row with its distinct n-grams for that shard and their counts. The shard sums
the counts across blocks and responds to each row in the same order, so aggregation and lookup take one round trip. A
response value is 0 if no other block has the n-gram, and otherwise 1 plus its count in the other blocks. Beyond
unigrams, a block requests only n-grams whose history and suffix both occur elsewhere; no other block can have the rest.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarn.llm.arrays import as_binary, to_byte_buffer, lengths_to_offsets, run_starts
from tarn.llm.automaton import Ngrams

_ROUTING_FIELDS = "block long, depth long, shard long"
REQUEST_SCHEMA = f"{_ROUTING_FIELDS}, keys binary, small binary, large binary"
RESPONSE_SCHEMA = f"{_ROUTING_FIELDS}, small binary, large binary, shard_total long, shard_distinct long"

# Unigram keys use the full hash. For longer n-grams the shard implies the leading bits, and 40 more distinguish its
# roughly one million entries. About one in a million collides, in which case the counts are merged.
_WORD_KEY_BYTES, _NGRAM_KEY_BYTES = 8, 5
_OVERFLOW_MARKER = 255


def build_requests(
    ngrams: Ngrams, previous_responses: pa.Table | None, block: int, num_shards: int
) -> pa.Table:
    """Build a block's requests for its highest-order n-grams, given the responses for all lower orders."""
    depth = len(ngrams.levels) - 1
    level = ngrams.levels[-1]
    lower_values = None
    for lower_depth in range(depth):
        lower_values = _decode_responses(
            ngrams, lower_depth, lower_values, previous_responses
        )
    candidates = _candidate_mask(ngrams, depth, lower_values)
    hashes = level.hashes[candidates]

    shard = ((hashes >> 32) * np.uint64(num_shards) >> 32).view(np.int64)
    offsets = np.append(np.flatnonzero(run_starts(shard)), len(shard))
    keys = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : _key_bytes(depth)]
    num_rows = len(offsets) - 1
    routing = {
        "block": np.full(num_rows, block),
        "depth": np.full(num_rows, depth),
        "shard": shard[offsets[:-1]],
    }
    return pa.table(
        routing
        | {"keys": as_binary(keys, offsets)}
        | _pack(level.counts[candidates], offsets)
    )


def answer(questions: pa.Table) -> pa.Table:
    """Aggregate one shard's requests and return a response row for each.

    The row for the lowest block id also carries the shard's total count and its number of nonzero counts.
    """
    counts, offsets = _unpack(questions)
    width = _key_bytes(questions["depth"][0].as_py())
    keys = np.zeros((len(counts), 8), np.uint8)
    keys[:, :width] = to_byte_buffer(questions["keys"])[0].reshape(-1, width)
    _, ngram_ids, request_counts = np.unique(
        keys.view("<u8").reshape(-1), return_inverse=True, return_counts=True
    )
    totals = np.bincount(ngram_ids, counts).astype(np.int64)

    blocks = questions["block"].to_numpy()
    is_first = blocks == blocks.min()
    return pa.table(
        {name: questions[name] for name in ("block", "depth", "shard")}
        | _pack(
            np.where(request_counts[ngram_ids] > 1, totals[ngram_ids] - counts + 1, 0),
            offsets,
        )
        | {
            "shard_total": is_first * totals.sum(),
            "shard_distinct": is_first * np.count_nonzero(totals),
        }
    )


def corpus_counts(ngrams: Ngrams, responses: pa.Table) -> list[np.ndarray]:
    """Return the counts of the block's n-grams over the whole training corpus, one array per level."""
    counts, values = [], None
    for depth, level in enumerate(ngrams.levels):
        values = _decode_responses(ngrams, depth, values, responses)
        counts.append(level.counts + np.maximum(values - 1, 0))
    return counts


def _key_bytes(depth: int) -> int:
    return _NGRAM_KEY_BYTES if depth else _WORD_KEY_BYTES


def _candidate_mask(
    ngrams: Ngrams, depth: int, lower_values: np.ndarray | None
) -> np.ndarray | slice:
    level = ngrams.levels[depth]
    return (
        (lower_values[level.histories] > 0) & (lower_values[level.suffixes] > 0)
        if depth
        else slice(None)
    )


def _decode_responses(
    ngrams: Ngrams, depth: int, lower_values: np.ndarray | None, responses: pa.Table
) -> np.ndarray:
    values = np.zeros(len(ngrams.levels[depth].hashes), np.int64)
    level_responses = responses.filter(pc.equal(responses["depth"], depth)).sort_by(
        "shard"
    )
    values[_candidate_mask(ngrams, depth, lower_values)] = _unpack(level_responses)[0]
    return values


def _pack(values: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each value as one byte, plus eight more for the few that overflow."""
    is_large = values >= _OVERFLOW_MARKER
    return {
        "small": as_binary(
            np.minimum(values, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": as_binary(
            values[is_large].astype("<i8"), lengths_to_offsets(is_large)[offsets]
        ),
    }


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    small, offsets = to_byte_buffer(table["small"])
    values = small.astype(np.int64)
    values[small == _OVERFLOW_MARKER] = to_byte_buffer(table["large"])[0].view("<i8")
    return values, offsets
