"""Token-level suffix arrays and repeated substring detection."""

import numpy as np

from tarn.llm.arrays import count_distinct, run_starts, sort_hashes


def build_suffix_array(tokens: np.ndarray, max_depth: float = np.inf) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Each pass sorts only the suffixes that are still tied, so after the first few passes only repeated text adds cost.
    The order of suffixes that share their first ``max_depth`` tokens is unspecified.
    """
    size = len(tokens)
    order, keys = sort_hashes(tokens)
    ranks = np.zeros(size + 1, np.int64)
    tied, depth = np.arange(size), 1
    while len(tied) and depth < max_depth:
        starts = run_starts(keys)
        ranks[order[tied]] = 1 + np.maximum.accumulate(np.where(starts, tied, 0))
        tied = tied[~(starts & np.append(starts[1:], True))]
        suffixes = order[tied]
        keys = ranks[suffixes] * (size + 1) + ranks[np.minimum(suffixes + depth, size)]
        # This sort is fastest on keys that differ in their high bits.
        key_order, _ = sort_hashes(keys.view(np.uint64) << (64 - 2 * size.bit_length()))
        order[tied], keys, depth = suffixes[key_order], keys[key_order], 2 * depth
    return order


class SubstringOccurrences:
    """Start ``positions`` of substrings of ``length`` tokens in a sequence of ``size`` tokens.

    The occurrences of one substring form an *interval*.
    """

    def __init__(
        self,
        positions: np.ndarray,
        is_interval_start: np.ndarray,
        size: int,
        length: int,
    ):
        self.positions = positions
        self._intervals = np.cumsum(is_interval_start) - 1
        self._size, self._length = size, length

    def support(self, owners: np.ndarray, owner_mask: np.ndarray) -> np.ndarray:
        """Return, per token, the maximum number of owners in ``owner_mask`` that share a substring covering it."""
        return self.covering(self.sharing(owners, owner_mask))

    def sharing(self, owners: np.ndarray, owner_mask: np.ndarray) -> np.ndarray:
        """Count, per interval, the distinct owners in ``owner_mask`` that contain its substring."""
        pairs, _ = count_distinct(
            self._intervals * len(owner_mask) + owners[self.positions]
        )
        return np.bincount(
            pairs // len(owner_mask), owner_mask[pairs % len(owner_mask)]
        ).astype(np.int64)

    def covering(self, interval_values: np.ndarray) -> np.ndarray:
        """Return, per token, the maximum value among the intervals whose common prefix covers it."""
        start_values = np.zeros(self._size, np.int64)
        start_values[self.positions] = interval_values[self._intervals]
        max_values = start_values.copy()
        for offset in range(1, self._length):
            np.maximum(
                max_values[offset:], start_values[:-offset], out=max_values[offset:]
            )
        return max_values


class RepeatedSubstrings(SubstringOccurrences):
    """Substrings of at least ``length`` tokens that occur more than once. ``singles`` also includes unique ones.

    Their suffixes are adjacent in the suffix array, forming an interval in which each suffix shares a prefix of that
    length with its predecessor.
    """

    def __init__(self, tokens: np.ndarray, length: int, singles: bool = False):
        order = build_suffix_array(tokens, length)
        has_min_length = order <= len(tokens) - length
        matches = 1 + np.flatnonzero(has_min_length[1:] & has_min_length[:-1])
        for offset in reversed(range(length)):
            matches = matches[
                tokens[offset:][order[matches]] == tokens[offset:][order[matches - 1]]
            ]
        matches_previous = np.zeros(len(tokens) + 1, bool)
        matches_previous[matches] = True
        in_interval = (
            has_min_length if singles else matches_previous[:-1] | matches_previous[1:]
        )
        super().__init__(
            order[in_interval], ~matches_previous[:-1][in_interval], len(tokens), length
        )
