"""A smoothed n-gram model represented as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each history seen in training is a state, and each n-gram is an arc leaving its history. If a state has no arc for a
word, its failure arc drops the oldest word of the history and applies the backoff weight. The model uses Jelinek-Mercer
smoothing, ``P(w | h) = lambda * c(hw) / c(h) + (1 - lambda) * P(w | shorter h)``, down to add-one smoothed unigrams.
The interpolation weights (``trusts``) are indexed by history length and count bucket, which is the bit length of the
history's count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tarn.llm.arrays import (
    HashIndex,
    chain,
    mix64,
    run_starts,
    sort_hashes,
    explode_indices,
)
from tarn.llm.words import tokenize_on_whitespace

# End-of-text token. It also serves as the history for the first word of the next text.
_END = np.uint64(0)
_ROOT = 0
_LANE_TOKENS = 128
_MAGNITUDES = 64
_TUNING_STEPS = 25
# Each count bucket uses the previous bucket's weight as a prior. This is the prior's strength, in held-out tokens.
_PRIOR_TOKENS = 10
# Probability ratio histogram: the number of bins per log2 unit, and the maximum absolute log2 ratio.
_RATIO_STEPS, _RATIO_DOUBLINGS = 16, 32
_RATIOS = np.exp2(
    np.arange(-_RATIO_STEPS * _RATIO_DOUBLINGS, _RATIO_STEPS * _RATIO_DOUBLINGS + 1)
    / _RATIO_STEPS
)


@dataclass(frozen=True)
class NgramLevel:
    """The distinct n-grams of one order, sorted by ``hashes``, with their ``counts`` in the training texts.

    ``at`` holds the index of the n-gram ending at each token, or -1. ``histories`` and ``suffixes`` index into the
    previous level and give each n-gram without its last and first word, respectively. ``words`` holds its last word.
    """

    hashes: np.ndarray
    counts: np.ndarray
    at: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray
    words: np.ndarray


class Ngrams:
    """The n-grams of a batch of texts, up to ``order`` words. Text ``i`` spans tokens ``offsets[i]:offsets[i + 1]``.

    Each text's counts are weighted by its ``training_copies``, which is 0 for held-out texts.
    """

    def __init__(self, texts: pa.Array, training_copies: np.ndarray, order: int):
        words = tokenize_on_whitespace(texts)
        token_hashes = np.insert(words.hashes, words.offsets[1:], _END)
        text_idx, positions = explode_indices(words.lengths + 1)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.training_copies = training_copies[text_idx]
        self.levels: list[NgramLevel] = []
        hashes = token_hashes
        for length in range(1, order + 1):
            self.levels.append(
                self._level(hashes, np.flatnonzero(positions >= length - 2))
            )
            hashes = chain(np.roll(hashes, 1), token_hashes)

    @property
    def tokens(self) -> np.ndarray:
        """The vocabulary index of each token. The end-of-text token has index 0."""
        return self.levels[0].at

    def _level(self, hashes: np.ndarray, positions: np.ndarray) -> NgramLevel:
        sort_idx, sorted_hashes = sort_hashes(hashes[positions])
        positions = positions[sort_idx]
        is_first = run_starts(sorted_hashes)
        starts = np.flatnonzero(is_first)
        ids = np.full(len(hashes), -1, np.int32)
        first_pos = positions[starts]
        ids[positions] = np.cumsum(is_first, dtype=np.int32) - 1
        counts = np.add.reduceat(
            self.training_copies[positions], starts, dtype=np.int64
        )
        prev_ids, words = (
            (self.levels[-1].at, self.tokens)
            if self.levels
            else (np.zeros_like(ids), ids)
        )
        return NgramLevel(
            sorted_hashes[starts],
            counts,
            ids,
            prev_ids[first_pos - 1],
            prev_ids[first_pos],
            words[first_pos],
        )


def unigram_probabilities(
    counts: np.ndarray, total_tokens: int, vocab_size: int
) -> np.ndarray:
    """Return add-one smoothed unigram probabilities, treating all unknown words as one extra vocabulary entry."""
    return (counts + 1) / (total_tokens + vocab_size + 1)


class BackoffAutomaton:
    """The automaton's states and arcs reachable from the texts in ``ngrams``, built from corpus-wide ``counts``."""

    def __init__(
        self,
        ngrams: Ngrams,
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        trusts: np.ndarray,
    ):
        self._order = len(counts)
        self._vocabulary = len(unigram_probs)
        keys = []
        weights = []
        targets = []
        failures = [[_ROOT]]
        backoffs = [[0.0]]
        # States and arc destinations of the previous level, which initially holds only the empty history.
        states = destinations = np.array([_ROOT], np.int32)
        probs, next_state = unigram_probs, _ROOT + 1
        for depth, level in enumerate(ngrams.levels):
            seen = counts[depth] > 0
            if depth:
                history_counts = counts[depth - 1][level.histories]
                lambdas = trusts[depth - 1][_bit_length(history_counts)]
                mle_probs = counts[depth] / np.maximum(
                    history_counts, np.maximum(counts[depth], 1)
                )
                probs = lambdas * mle_probs + (1 - lambdas) * probs[level.suffixes]

            sources = states[level.histories]
            destinations = destinations[level.suffixes]
            if depth + 1 < self._order:
                failures.append(states[level.suffixes])
                backoffs.append(np.log10(1 - trusts[depth])[_bit_length(counts[depth])])
                states = np.arange(next_state, next_state + len(seen), dtype=np.int32)
                next_state += len(seen)
                destinations = np.where(
                    seen & ((level.words > 0) | (depth == 0)), states, destinations
                )

            has_arc = seen | (depth == 0)
            keys.append(self._key(sources[has_arc], level.words[has_arc]))
            weights.append(np.log10(probs[has_arc]))
            targets.append(destinations[has_arc])

        sort_idx, keys = sort_hashes(np.concatenate(keys))
        self._arcs = HashIndex(keys)
        self._weights = np.concatenate(weights)[sort_idx]
        self._targets = np.concatenate(targets)[sort_idx]
        self._failures = np.concatenate(failures)
        self._backoffs = np.concatenate(backoffs)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in a single stateful left-to-right pass.

        The token stream is split into lanes that are processed in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane starts that many tokens early to reach its correct initial state.
        """
        warmup = self._order - 1
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(tokens, (warmup, num_lanes * _LANE_TOKENS - len(tokens)))
        states = np.full(num_lanes, _ROOT)
        scores = np.zeros((warmup + _LANE_TOKENS, num_lanes))
        for step, step_scores in enumerate(scores):
            words = padded[step::_LANE_TOKENS]
            pending = np.arange(num_lanes)
            while len(pending):
                arcs = self._arcs.find(self._key(states[pending], words[pending]))
                matched = pending[arcs >= 0]
                pending = pending[arcs < 0]
                arcs = arcs[arcs >= 0]
                step_scores[matched] += self._weights[arcs]
                states[matched] = self._targets[arcs]
                step_scores[pending] += self._backoffs[states[pending]]
                states[pending] = self._failures[states[pending]]
        return scores[warmup:].T.reshape(-1)[: len(tokens)]

    def _key(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return mix64(
            (states.astype(np.int64) * self._vocabulary + words).view(np.uint64)
        )


def deleted_interpolation_counts(
    ngrams: Ngrams,
    counts: Sequence[np.ndarray],
    total_tokens: int,
    vocab_size: int,
    trusts: np.ndarray,
) -> np.ndarray:
    """Build a deleted interpolation histogram, predicting each training text from corpus-wide ``counts`` minus its own.

    Tokens are binned by the count bucket of their longest history, and by the ratio of the highest-order probability to
    the lower-order probability interpolated with ``trusts``. Histograms from different texts can be summed, and are the
    only input ``tune_interpolation_weights`` needs.
    """
    lengths = np.diff(ngrams.offsets)
    copies = ngrams.training_copies.astype(np.int64)
    text_idx, positions = explode_indices(lengths)

    def count_within_text(level: NgramLevel) -> np.ndarray:
        sort_idx, pair_hashes = sort_hashes(
            mix64((text_idx << 32 | level.at + 1).view(np.uint64))
        )
        run_lengths = np.diff(
            np.flatnonzero(run_starts(pair_hashes)), append=len(pair_hashes)
        )
        text_counts = np.empty(len(pair_hashes), np.int64)
        text_counts[sort_idx] = np.repeat(run_lengths, run_lengths)
        return text_counts * copies

    text_counts = count_within_text(ngrams.levels[0])
    probs = unigram_probabilities(
        counts[0][ngrams.tokens] - text_counts,
        total_tokens - lengths[text_idx] * copies,
        vocab_size,
    )
    for depth, level in enumerate(ngrams.levels[1:], 1):
        history_counts = np.append(counts[depth - 1][level.histories], 0)[level.at]
        history_counts -= np.where(positions > 0, np.roll(text_counts, 1), copies)
        valid_idx, text_counts = np.flatnonzero(
            (history_counts > 0) & (copies > 0)
        ), count_within_text(level)
        buckets = _bit_length(history_counts[valid_idx])
        mle_probs = (
            counts[depth][level.at[valid_idx]] - text_counts[valid_idx]
        ) / history_counts[valid_idx]
        if depth < len(ngrams.levels) - 1:
            lambdas = trusts[depth - 1][buckets]
            probs[valid_idx] = lambdas * mle_probs + (1 - lambdas) * probs[valid_idx]

    ratios = np.clip(mle_probs / probs[valid_idx], _RATIOS[0], _RATIOS[-1])
    ratio_bins = np.rint(_RATIO_STEPS * (np.log2(ratios) + _RATIO_DOUBLINGS)).astype(
        np.int64
    )
    return np.bincount(buckets * len(_RATIOS) + ratio_bins)


def tune_interpolation_weights(histogram: np.ndarray) -> np.ndarray:
    """Fit a weight per count bucket for one history length by running EM on ``deleted_interpolation_counts`` output."""
    bins = np.flatnonzero(histogram)
    buckets = bins // len(_RATIOS)
    ratios = _RATIOS[bins % len(_RATIOS)]
    histogram = histogram[bins]
    lambdas = np.full(_MAGNITUDES, 0.5)
    token_counts = np.bincount(buckets, histogram, _MAGNITUDES)
    for _ in range(_TUNING_STEPS):
        weighted = lambdas[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            histogram * weighted / (weighted + 1 - lambdas[buckets]),
            _MAGNITUDES,
        )
        for i in range(1, _MAGNITUDES):
            lambdas[i] = (expected_counts[i] + _PRIOR_TOKENS * lambdas[i - 1]) / (
                token_counts[i] + _PRIOR_TOKENS
            )
    return np.clip(lambdas, 0.01, 0.99)


def _bit_length(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count."""
    return np.frexp(counts)[1]
