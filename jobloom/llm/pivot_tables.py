"""Link all 64-bit fingerprints within a Hamming radius using pivot-based filtering.

A fingerprint's coordinates are its distances to the pivots (reference fingerprints). By the triangle inequality,
a pair can be pruned if any coordinate differs by more than the radius; the rest are verified by exact distance.

The same distance table is used for blocking, which avoids an all-pairs comparison. Pivots are grouped into
radius + 1 families, and pivots in a family differ from each other only within that family's block of bits.
A pair within the radius matches on at least one block, so its coordinates in that family differ by a constant.
A cell groups the fingerprints whose coordinates in a family are equal up to a constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, size

from jobloom.llm.batches import iter_slices
from jobloom.operators.components import merge_roots
from jobloom.operators.joins import join_group_stats
from jobloom.scratch import checkpoint, checkpoint_with_count

MAX_RADIUS = 7
PIVOTS_PER_FAMILY = 16
_FINGERPRINTS_PER_BATCH = 1 << 16


class Pivots:
    """A random set of reference fingerprints."""

    def __init__(self, radius: int, seed: int):
        rng = np.random.default_rng(seed)
        bits = np.uint64(1) << rng.permutation(64).astype(np.uint64)
        block_masks = np.array(
            [[block.sum()] for block in np.array_split(bits, radius + 1)], np.uint64
        )
        bases = rng.integers(1 << 64, size=block_masks.shape, dtype=np.uint64)
        flips, self._multipliers = rng.integers(
            1 << 64, size=(2, radius + 1, PIVOTS_PER_FAMILY), dtype=np.uint64
        )
        self._families = bases ^ (flips & block_masks)
        self._radius = radius

    def distance_table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Compute the Hamming distance from each pivot of each family to each fingerprint."""
        return np.bitwise_count(
            self._families[:, :, None] ^ fingerprints.view(np.uint64)
        ).view(np.int8)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each fingerprint to one child of its current cell per pivot family."""
        for batch in batches:
            parent_cells = batch["cell"].to_numpy().view(np.uint64)
            for distances, multipliers in zip(
                self.distance_table(batch["fingerprint"].to_numpy()), self._multipliers
            ):
                coordinate_hash = multipliers[1:] @ (
                    distances[1:] - distances[0]
                ).astype(np.uint64)
                child_cells = (parent_cells ^ (parent_cells >> 31) ^ multipliers[1]) * (
                    multipliers[0] | 1
                ) + coordinate_hash
                yield pa.record_batch(
                    {
                        "cell": child_cells.view(np.int64),
                        "fingerprint": batch["fingerprint"],
                    }
                )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield spanning edges, at most one per member, that connect each cell's ``members`` within the radius."""
        for batch in batches:
            for cells in iter_slices(batch["members"], _FINGERPRINTS_PER_BATCH):
                members = cells.flatten().to_numpy()
                roots = np.arange(len(members))
                for left, right in self._survivors(
                    pc.list_parent_indices(cells).to_numpy(), members
                ):
                    within_radius = (
                        np.bitwise_count(
                            (members[left] ^ members[right]).view(np.uint64)
                        )
                        <= self._radius
                    )
                    roots = merge_roots(
                        roots, left[within_radius], right[within_radius]
                    )
                non_roots = np.flatnonzero(roots != np.arange(len(members)))
                yield pa.record_batch(
                    {"one": members[roots[non_roots]], "other": members[non_roots]}
                )

    def _survivors(
        self, cells: np.ndarray, members: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of same-cell candidate pairs that pass pivot filtering, sweeping along the first coordinate."""
        distances = self.distance_table(members).reshape(-1, len(members)).T
        sort_keys = cells * 128 + distances[:, 0]
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        distances = distances[order]
        rows = np.arange(len(members))
        for offset in count(1):
            rows = rows[rows + offset < len(members)]
            rows = rows[sort_keys[rows + offset] - sort_keys[rows] <= self._radius]
            if not len(rows):
                return
            candidates = rows[
                np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
                <= self._radius
            ]
            yield order[candidates], order[candidates + offset]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_cell_size: int = 2048
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all fingerprint pairs within ``radius``.

    ``fingerprint`` values must be distinct. Cells larger than ``max_cell_size`` are repeatedly split with new pivots,
    so no task gets an oversized group and the edge count is linear in the fingerprint count regardless of density.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The bit distance must lie between 0 and {MAX_RADIUS}.")
    pending = fingerprints.select(lit(0).cast("long").alias("cell"), "fingerprint")
    small_cells = []
    for depth in count():
        assigned = checkpoint(
            pending.mapInArrow(
                Pivots(radius, depth).place, "cell long, fingerprint long"
            )
        )
        oversized, num_oversized = checkpoint_with_count(
            assigned.groupBy("cell").count().filter(col("count") > max_cell_size)
        )
        if not num_oversized:
            small_cells.append(assigned)
            break
        with_counts = join_group_stats(
            assigned,
            oversized,
            ["cell"],
            group_size="count",
            spread_by=["fingerprint"],
            how="left",
        )
        small_cells.append(with_counts.filter(col("count").isNull()).drop("count"))
        pending = with_counts.filter(col("count").isNotNull()).drop("count")

    cells = reduce(DataFrame.unionByName, small_cells).groupBy("cell")
    multi_member_cells = cells.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    return multi_member_cells.mapInArrow(Pivots(radius, 0).link, "one long, other long")
