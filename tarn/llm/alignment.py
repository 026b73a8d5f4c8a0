"""Local alignment of two word sequences (Smith and Waterman, 1981), with a linear gap penalty."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, 1


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in ``passage``.

    Only one row of the scoring matrix is kept in memory.
    """
    score, query_end, passage_end = _best_cell(query, passage)
    _, _, length = _best_cell(query[:query_end][::-1], passage[:passage_end][::-1])
    return score, passage_end - length, passage_end


def _best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the scoring matrix's maximum with its row and column, breaking ties by earliest passage position."""
    gap_penalties = GAP * np.arange(1, len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_index, word in enumerate(query, 1):
        from_previous_row = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH),
            np.maximum(row[1:] - GAP, 0),
        )
        # Horizontal gaps depend on the previous cell. Adding their penalties back reduces this to a running maximum.
        row[1:] = (
            np.maximum.accumulate(from_previous_row + gap_penalties) - gap_penalties
        )
        column_index = int(row.argmax())
        if (row[column_index], -column_index) > (best[0], -best[2]):
            best = int(row[column_index]), row_index, column_index
    return best
