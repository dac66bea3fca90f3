"""Find the token boundaries shared by two tokenizations of the same text, using divide and conquer.

Each interval is split recursively at a shared boundary near its midpoint. An interval with no interior shared
boundary is a leaf. The search is vectorised across all intervals at the same depth.
"""

from __future__ import annotations

import numpy as np

_NONE = -1


def _find_midpoint_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices at the interior shared boundary nearest each interval's midpoint.

    Intervals span A tokens ``first`` to ``last``. The A end offsets around the midpoint are looked up in ``b_ends``
    by binary search, doubling the search radius on each iteration.
    """
    midpoint = (first + last - 1) // 2
    b_index = np.searchsorted(b_ends, a_ends[midpoint])
    a_index = np.where(b_ends[b_index] == a_ends[midpoint], midpoint, _NONE)
    pending = np.flatnonzero(a_index == _NONE)
    radius = 1
    while len(pending := pending[midpoint[pending] + radius < last[pending]]):
        deltas = np.outer(np.arange(radius, 2 * radius), (1, -1)).ravel()
        a_candidates = np.clip(
            midpoint[pending, None] + deltas,
            first[pending, None],
            last[pending, None] - 1,
        )
        b_candidates = np.searchsorted(b_ends, a_ends[a_candidates])
        is_shared = b_ends[b_candidates] == a_ends[a_candidates]
        found = is_shared.any(axis=1)
        nearest = found, is_shared[found].argmax(axis=1)
        a_index[pending[found]], b_index[pending[found]] = (
            a_candidates[nearest],
            b_candidates[nearest],
        )
        pending, radius = pending[~found], 2 * radius
    return a_index, b_index


def find_minimal_aligned_groups(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in order, the last A and B token indices of each minimal group of tokens covering the same bytes.

    ``a_ends`` and ``b_ends`` are the strictly increasing byte offsets at which tokens end in the concatenated texts.
    Consecutive ``a_bounds`` delimit each text's A tokens, the last of which must end on a B token boundary.
    """
    bounds = np.unique(a_bounds)
    first, last = bounds[:-1], bounds[1:] - 1
    a_to_b = np.full(len(a_ends), _NONE)
    a_to_b[last] = np.searchsorted(b_ends, a_ends[last])
    while (can_split := first < last).any():
        first, last = first[can_split], last[can_split]
        a_index, b_index = _find_midpoint_boundaries(a_ends, b_ends, first, last)
        to_split = np.flatnonzero(a_index != _NONE)
        boundaries = a_index[to_split]
        a_to_b[boundaries] = b_index[to_split]
        first = np.column_stack([first[to_split], boundaries + 1]).ravel()
        last = np.column_stack([boundaries, last[to_split]]).ravel()
    a_last = np.flatnonzero(a_to_b != _NONE)
    return a_last, a_to_b[a_last]
