"""Select pairwise feature interactions that predict a label better than either feature alone."""

import numpy as np

from tarn.llm.arrays import count_distinct, lengths_to_offsets
from tarn.llm.factorization import SparseRows

_PAIRS_PER_BATCH = 1024


def select_pair_features(
    rows: SparseRows, positive: np.ndarray, negative: np.ndarray, min_g_stat: float
) -> np.ndarray:
    """Return the features in pairs that separate ``positive`` from ``negative`` rows, both given as row indices.

    Among the rows containing either feature of a pair, the other feature must pass a G-test. ``min_g_stat`` is the
    threshold for a single test, and is raised with the number of pairs to correct for multiple comparisons.
    """
    if not len(positive) or not len(negative):
        return np.empty(0, np.int64)
    positive_rows = rows.take(positive)
    num_features = int(rows.features.max(initial=0)) + 1
    pos_counts = np.bincount(positive_rows.features, minlength=num_features)
    totals = pos_counts.copy()
    for row in negative:
        totals[rows.of(row)] += 1

    # Prune features that would miss the threshold even if a second feature split their rows perfectly.
    candidates = np.flatnonzero(pos_counts)
    candidates = candidates[
        _deviance(pos_counts[candidates], totals[candidates]) >= min_g_stat
    ]
    min_g_stat += 2 * np.log(max(len(candidates) * (len(candidates) - 1) / 2, 1))
    candidates = candidates[
        _deviance(pos_counts[candidates], totals[candidates]) >= min_g_stat
    ]
    candidate_index = np.full(num_features, -1, np.int32)
    candidate_index[candidates] = np.arange(len(candidates))
    pos_counts, totals = pos_counts[candidates], totals[candidates]

    def passes_g_test(
        feature: int, others: np.ndarray, pair_pos: np.ndarray, pair_totals: np.ndarray
    ) -> np.ndarray:
        is_significant = np.ones(len(others), bool)
        for side in (feature, others):
            split_deviance = _deviance(pair_pos, pair_totals) + _deviance(
                pos_counts[side] - pair_pos, totals[side] - pair_totals
            )
            is_significant &= (
                _deviance(pos_counts[side], totals[side]) - split_deviance >= min_g_stat
            )
            is_significant &= pair_pos * totals[side] > pos_counts[side] * pair_totals
        return is_significant

    positive_rows = SparseRows(
        candidate_index[positive_rows.features],
        positive_rows.values,
        positive_rows.offsets,
    )
    positive_rows = positive_rows.only(positive_rows.features >= 0)
    rows_by_feature = np.repeat(
        np.arange(len(positive)), np.diff(positive_rows.offsets)
    )[np.argsort(positive_rows.features)]
    neg_bitsets = np.zeros((len(candidates) + 1, len(negative) // 64 + 1), np.uint64)
    for bit, row in enumerate(negative):
        neg_bitsets[candidate_index[rows.of(row)], bit // 64] |= np.uint64(
            1 << bit % 64
        )

    is_paired = np.zeros(len(candidates), bool)
    starts = lengths_to_offsets(pos_counts)
    for feature in range(len(candidates)):
        cooccurring = positive_rows.take(
            rows_by_feature[starts[feature] : starts[feature + 1]]
        ).features
        others, pair_pos = count_distinct(cooccurring[cooccurring > feature])
        candidate_pairs = np.flatnonzero(
            passes_g_test(feature, others, pair_pos, pair_pos)
        )
        for batch in np.split(
            candidate_pairs,
            range(_PAIRS_PER_BATCH, len(candidate_pairs), _PAIRS_PER_BATCH),
        ):
            pair_neg = np.bitwise_count(
                neg_bitsets[others[batch]] & neg_bitsets[feature]
            ).sum(axis=1, dtype=np.int64)
            selected = others[batch][
                passes_g_test(
                    feature, others[batch], pair_pos[batch], pair_pos[batch] + pair_neg
                )
            ]
            is_paired[selected] = True
            is_paired[feature] |= len(selected) > 0
    return candidates[is_paired]


def _deviance(pos_counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return twice the log loss of predicting a group's positive rate for all of its rows.

    The G statistic is the reduction in deviance from splitting the group.
    """
    return 2 * sum(
        count * np.log(np.maximum(totals, 1) / np.maximum(count, 1))
        for count in (pos_counts, totals - pos_counts)
    )
