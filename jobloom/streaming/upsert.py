"""Micro-batch upserts into a keyed table stored as plain Parquet."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from jobloom.sources.versioned import VersionedTable

# Number of parts in the same tier that are compacted into one.
PARTS_PER_MERGE = 8


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table. ``merge`` must reduce rows to one per key and be safe to reapply to its own output.

    Each batch writes only its own keys, and reads merge the parts. Parts are compacted in tiers,
    so both the number of parts and the write amplification grow logarithmically with the
    number of batches.
    """

    store: VersionedTable
    merge: Callable[[DataFrame], DataFrame]

    def upsert(
        self,
        batch_df: DataFrame,
        batch_id: int,
        removed: DataFrame | None = None,
        **side_tables: DataFrame,
    ) -> None:
        """Upsert a batch unless it has already been committed; for use with ``foreachBatch``.

        The same commit deletes existing rows that match the single key column of ``removed``, and appends each
        DataFrame in ``side_tables`` to the side table of that name.
        """
        parts = self.store.parts()
        if parts and batch_id <= parts[0].last:
            # A stateful stream commits its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * PARTS_PER_MERGE) == 0:
            compaction_span *= PARTS_PER_MERGE
        parts_to_compact = [
            part for part in parts if part.last > batch_id - compaction_span
        ]
        rows = self.merge(batch_df)
        tombstones = [] if removed is None else [removed]

        def apply_changes(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
            return new_df.unionByName(
                stored_df
                if removed is None
                else stored_df.join(removed, removed.columns, "left_anti")
            )

        if parts_to_compact:
            rows = self.merge(apply_changes(rows, self.store.read(parts_to_compact)))
            side_tables = {
                name: apply_changes(df, self.store.read_beside(name, parts_to_compact))
                for name, df in side_tables.items()
            }
        # Carry tombstones forward from compacted parts, so that rows deleted from older parts do not reappear.
        if tombstone_parts := [
            part
            for part in parts_to_compact
            if self.store.has_beside("removed", [part])
        ]:
            tombstones.append(self.store.read_beside("removed", tombstone_parts))
        if tombstones and len(parts_to_compact) < len(parts):
            side_tables["removed"] = reduce(DataFrame.union, tombstones)
        self.store.write_part(
            rows,
            parts_to_compact[-1].first if parts_to_compact else batch_id,
            batch_id,
            **side_tables,
        )

    def read(self) -> DataFrame:
        """Return the merged table as of the last committed batch."""
        return self.merge(self.store.read())
