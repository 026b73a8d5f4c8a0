"""Shingling, MinHash signatures (Ertl, "SuperMinHash", 2017), LSH banding and exact set intersection sizes."""

from functools import reduce

import numpy as np
import pyarrow as pa

from tarn.llm.arrays import (
    chain,
    deduplicate_per_owner,
    mix64,
    lengths_to_offsets,
    run_starts,
    explode_indices,
    segment_sums,
)
from tarn.llm.words import Words, tokenize_on_whitespace

SIGNATURE_SIZE = 256

_UNSET_HASH = ~np.uint64(0)
_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, size: int) -> Words:
    """Return each text's distinct ``size``-word shingles. Shorter texts yield one, and texts without words none."""
    words = tokenize_on_whitespace(texts)
    ngrams = words.ngrams(size)
    text_indices, shingles = deduplicate_per_owner(ngrams.owners, ngrams.hashes)

    short_rows = np.flatnonzero((words.lengths > 0) & (words.lengths < size))
    segment_ids, positions = explode_indices(words.lengths[short_rows])
    positional_hashes = chain(
        words.hashes[words.offsets[short_rows][segment_ids] + positions],
        positions.view(np.uint64),
    )
    insert_at = np.searchsorted(text_indices, short_rows)
    shingles = np.insert(
        shingles,
        insert_at,
        segment_sums(positional_hashes, lengths_to_offsets(words.lengths[short_rows])),
    )
    return Words(
        shingles,
        lengths_to_offsets(
            np.bincount(
                np.insert(text_indices, insert_at, short_rows), minlength=len(texts)
            )
        ),
    )


def random_draws(elements: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's pseudorandom 32-bit fraction and swap index in ``[rank, SIGNATURE_SIZE)`` for a rank."""
    bits = chain(elements, np.uint64(rank))
    return bits & np.uint64(0xFFFFFFFF), rank + (
        (bits >> 32) * np.uint64(SIGNATURE_SIZE - rank) >> 32
    ).view(np.int64)


def superminhash(sets: Words) -> np.ndarray:
    """Compute one signature per set. Two sets match at a position with probability equal to their Jaccard similarity.

    Each element permutes the positions and assigns its j-th position the value j plus a fraction; each position keeps
    the minimum. One element is therefore unlikely to supply many minima, which reduces the variance. Permutations are
    generated one rank at a time. A set stops early once all its positions are filled, because later ranks only produce
    larger values.
    """
    signatures = np.full((len(sets.lengths), SIGNATURE_SIZE), _UNSET_HASH)
    elements, set_indices = sets.hashes, sets.owners
    is_incomplete = sets.lengths > 0

    def update_signatures(
        rank: int, fractions: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Apply this rank's values and return a mask of the elements whose set's signature is still incomplete."""
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * SIGNATURE_SIZE + positions,
            fractions | np.uint64(rank << 32),
        )
        is_incomplete[is_incomplete] = (signatures[is_incomplete] == _UNSET_HASH).any(
            axis=1
        )
        return is_incomplete[set_indices]

    # Large sets finish after the first rank, so process it before allocating the permutations.
    fractions, swaps = random_draws(elements, 0)
    is_active = update_signatures(0, fractions, swaps)
    elements, set_indices = elements[is_active], set_indices[is_active]
    permutations = np.tile(np.arange(SIGNATURE_SIZE, dtype=np.uint8), len(elements))
    starts = np.arange(len(elements)) * SIGNATURE_SIZE
    permutations[starts + swaps[is_active]] = 0
    for rank in range(1, SIGNATURE_SIZE):
        if not len(elements):
            break
        fractions, swaps = random_draws(elements, rank)
        is_active = update_signatures(rank, fractions, permutations[starts + swaps])
        permutations[starts + swaps] = permutations[starts + rank]
        elements, set_indices, starts = (
            elements[is_active],
            set_indices[is_active],
            starts[is_active],
        )
    return signatures


def rows_per_band(threshold: float, max_false_negative_rate: float) -> int:
    """Return the largest band size that stays within ``max_false_negative_rate`` for pairs at the threshold."""
    band_sizes = range(1, SIGNATURE_SIZE + 1)
    return max(
        (
            n
            for n in band_sizes
            if (1 - threshold**n) ** (SIGNATURE_SIZE // n) <= max_false_negative_rate
        ),
        default=1,
    )


def band_hashes(signatures: np.ndarray, band_size: int) -> np.ndarray:
    num_bands = SIGNATURE_SIZE // band_size
    band_rows = (
        signatures[:, row * num_bands : (row + 1) * num_bands]
        for row in range(band_size)
    )
    return reduce(chain, band_rows, mix64(np.arange(num_bands, dtype=np.uint64)))


def intersection_sizes(sets: Words) -> np.ndarray:
    """Compute pairwise intersection sizes as a chunked incidence matrix product. The diagonal is not meaningful."""
    num_sets = len(sets.lengths)
    order = np.argsort(sets.hashes)
    starts = run_starts(sets.hashes[order])
    is_shared = ~(starts & np.append(starts[1:], True))
    set_indices = sets.owners[order][is_shared]
    columns = np.cumsum(starts[is_shared]) - 1

    sizes = np.zeros((num_sets, num_sets), np.int64)
    num_shared = int(starts[is_shared].sum())
    chunk_width = max(1, _MATRIX_CELLS // num_sets)
    for chunk_start in range(0, num_shared, chunk_width):
        entries = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + chunk_width])
        )
        incidence = np.zeros(
            (num_sets, min(chunk_width, num_shared - chunk_start)), np.float32
        )
        incidence[set_indices[entries], columns[entries] - chunk_start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
