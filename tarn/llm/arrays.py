"""NumPy idioms for the work inside a task: hashing, lists of uneven length, and lookups."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The hash of two hashes in this order."""
    return mix64(earlier * GOLDEN_RATIO_64 + later)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of lists with these lengths: the number of its list, and its place in it."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) - lengths_to_offsets(lengths)[owners]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list, 0 for an empty one. The lists must cover ``values``."""
    filled = np.flatnonzero(np.diff(offsets))
    sums = np.add.reduceat(values, offsets[filled])
    result = np.zeros(len(offsets) - 1, sums.dtype)
    result[filled] = sums
    return result


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each position is the first or differs from the one before it in any key."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of 64-bit hashes in ascending order, equal ones as given, and the hashes in that order.

    Sorting values is several times faster than sorting positions, so each position takes the place of its hash's lowest
    bits. The rare hashes that differ only in those are put right afterwards.
    """
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~low_bits
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= low_bits
    order = keys.view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = hashes[order]
    return order, ordered


def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(run_starts(values))
    return values[starts], np.diff(starts, append=len(values))


def merge_counts(
    parts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Combine several results of ``count_distinct``."""
    if len(parts) == 1:
        return parts[0]
    values, counts = map(np.concatenate, zip(*parts))
    values, slots = np.unique(values, return_inverse=True)
    return values, np.bincount(slots, counts).astype(np.int64)


def deduplicate_per_owner(
    owners: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """One of each pair of owner and hash, in the order given."""
    order, pairs = sort_hashes(hashes + owners.astype(np.uint64) * GOLDEN_RATIO_64)
    kept = np.zeros(len(pairs), bool)
    kept[order[run_starts(pairs)]] = True
    return owners[kept], hashes[kept]


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values laid end to end, and their offsets. A null has no bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of the values, or rows of values, between each two offsets."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer((offsets * width).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class HashIndex:
    """Finds 64-bit hashes in a sorted array. Their leading bits say where to look, which beats a binary search."""

    def __init__(self, sorted_hashes: np.ndarray):
        bits = len(sorted_hashes).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        slots = (sorted_hashes >> self._shift).view(np.int64)
        self._first_of_slot = lengths_to_offsets(
            np.bincount(slots, minlength=1 << bits)
        ).astype(np.int32)
        self._hashes = np.append(sorted_hashes, ~np.uint64(0))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The first position of each hash, or -1."""
        positions = self._first_of_slot[(hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        behind = np.flatnonzero(self._hashes[positions] < hashes)
        while len(behind):
            positions[behind] += 1
            behind = behind[self._hashes[positions[behind]] < hashes[behind]]
        return np.where(
            (self._hashes[positions] == hashes) & (positions < len(self._hashes) - 1),
            positions,
            -1,
        )
