"""Banded edit distance."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_STRIDE = 64


def banded_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> int | None:
    """Return the Levenshtein distance of two integer sequences, or None if above ``max_edits``.

    Tracks the furthest row reached on each diagonal for each edit count (Ukkonen, "Algorithms for
    Approximate String Matching", 1985). The band is limited to diagonals that can still reach the
    end, so the cost scales with the edit distance rather than the sequence lengths.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return None
    left_windows, right_windows = (
        sliding_window_view(np.append(seq, np.zeros(_STRIDE, seq.dtype)), _STRIDE)
        for seq in (left, right)
    )
    diagonals = np.arange(-max_edits - 1, max_edits + 2)
    last_rows = np.minimum(len(left), len(right) - diagonals)
    center = max_edits + 1
    furthest = np.full(len(diagonals), -len(diagonals))
    furthest[center] = -1
    for edits in range(max_edits + 1):
        low = center + max(-edits, target_diagonal - (max_edits - edits), -len(left))
        high = (
            center + min(edits, target_diagonal + (max_edits - edits), len(right)) + 1
        )
        rows = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        rows = np.minimum(
            np.maximum(rows, furthest[low - 1 : high - 1]), last_rows[low:high]
        )
        band = diagonals[low:high]
        limits = last_rows[low:high]
        active = np.flatnonzero(left_windows[rows, 0] == right_windows[rows + band, 0])
        while len(active):
            mismatches = (
                left_windows[rows[active]] != right_windows[rows[active] + band[active]]
            )
            match_lengths = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), _STRIDE
            )
            rows[active] += match_lengths
            active = active[
                (match_lengths == _STRIDE) & (rows[active] < limits[active])
            ]
        furthest[low:high] = np.minimum(rows, limits)
        if furthest[center + target_diagonal] == len(left):
            return edits
    return None
