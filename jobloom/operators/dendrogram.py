"""Average-linkage dendrograms over the rows or columns of a small summary matrix, for clustered heat maps."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, count, product
from statistics import fmean

MERGE_SCHEMA = (
    "step int, left_members array<string>, right_members array<string>, height double"
)
TIE_TOLERANCE = 1e-9


def average_linkage(vectors: Mapping[str, Sequence[float]]) -> Iterator[dict]:
    """Yield the merge steps of agglomerative clustering, merging the two closest clusters until one remains.

    Cluster distance is the mean pairwise Euclidean distance between their members. Members are sorted by name,
    the left cluster has the smaller first member, and ties are broken by the smallest first members.
    """

    def compute_distance(
        cluster_a: tuple[str, ...], cluster_b: tuple[str, ...]
    ) -> float:
        return fmean(
            math.dist(vectors[left], vectors[right])
            for left, right in product(cluster_a, cluster_b)
        )

    clusters = {(name,) for name in vectors}
    for step in count(1):
        heights = {
            pair: compute_distance(*pair) for pair in combinations(sorted(clusters), 2)
        }
        if not heights:
            return
        min_height = min(heights.values())
        left, right = min(
            pair
            for pair, height in heights.items()
            if height <= min_height + TIE_TOLERANCE
        )
        clusters = clusters - {left, right} | {tuple(sorted(left + right))}
        height = heights[left, right]
        yield {
            "step": step,
            "left_members": left,
            "right_members": right,
            "height": height if height >= TIE_TOLERANCE else 0.0,
        }
