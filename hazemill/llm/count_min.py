"""A count-min sketch stored as a DataFrame, so that it scales with the corpus and is never broadcast.

The upper 32 bits of an item's 64-bit hash select a slice of the sketch, and the lower 32 bits, its key,
select one counter in each row of that slice. Counters saturate at two, since the sketch is only used to
detect duplicates. A per-partition sketch is nearly empty, so it is shuffled in sparse form: the keys whose
counters it increments. Sketches are merged by summing them per slice. Hash collisions can only increase
an item's counters, so their minimum never underestimates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazemill.llm.arrays import binary_array, flatten_bytes, run_start_mask

PARTITION_SCHEMA = "slice long, keys binary"
# Maximum number of items a slice is sized for. Bounds the memory of the task that merges or reads it.
_SLICE_ITEMS = 2 << 20
# Below that limit, the slice count is kept low enough for each shuffled row to hold about this many items.
_ITEMS_PER_ROW = 4096


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: ``slices`` slices, each with ``depth`` rows of ``width`` counters."""

    slices: int
    depth: int
    width: int

    @classmethod
    def sized_for(cls, n_items: int, depth: int, counters_per_item: float) -> CountMin:
        """Size a sketch with ``counters_per_item`` per row. Depth 3 with 4 per item gives 1% false positives."""
        slices = 1 + max(math.isqrt(n_items // _ITEMS_PER_ROW), n_items // _SLICE_ITEMS)
        return cls(slices, depth, width=1 + int(counters_per_item * n_items / slices))

    def partition_sketch(self, hashes: np.ndarray) -> pa.RecordBatch:
        """Build one partition's sparse sketch with ``PARTITION_SCHEMA``. Each item is counted at most twice."""
        hashes = np.sort(hashes)
        return self.by_slice(
            np.delete(hashes, np.flatnonzero(hashes[2:] == hashes[:-2]))
        )

    def by_slice(
        self, hashes: np.ndarray, **extra_columns: np.ndarray
    ) -> pa.RecordBatch:
        """Group items into one row per non-empty slice, with ``keys`` and ``extra_columns`` packed as bytes."""
        slice_ids = ((hashes >> 32) * np.uint64(self.slices) >> 32).astype(
            np.min_scalar_type(self.slices)
        )
        order = np.argsort(slice_ids, kind="stable")
        starts = np.flatnonzero(run_start_mask(slice_ids[order]))
        offsets = np.append(starts, len(order))
        columns = {"keys": hashes.astype(np.uint32)} | extra_columns
        packed = {
            name: binary_array(values[order], offsets)
            for name, values in columns.items()
        }
        return pa.record_batch(
            {"slice": slice_ids[order[starts]].astype(np.int64)} | packed
        )

    def merged(self, partition_sketches: DataFrame) -> DataFrame:
        """Merge the sketches by ``slice``. ``full`` is a bitmap with one bit per counter, set if it reached two."""

        def merge_slice(group: pa.Table) -> pa.Table:
            saturated = [
                np.bincount(cells, minlength=self.width) >= 2
                for cells in self._cells(unpack_column(group, "keys"))
            ]
            return pa.table(
                {
                    "slice": group["slice"][:1],
                    "full": [np.packbits(saturated).tobytes()],
                }
            )

        return partition_sketches.groupBy("slice").applyInArrow(
            merge_slice, "slice long, full binary"
        )

    def is_repeated(self, merged_slice: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys with an estimated count of at least two, given one row from ``merged``."""
        bits = np.unpackbits(
            unpack_column(merged_slice, "full", np.uint8), count=self.depth * self.width
        )
        rows = bits.view(bool).reshape(self.depth, self.width)
        return np.all(
            [row[cells] for row, cells in zip(rows, self._cells(keys))], axis=0
        )

    def _cells(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the keys' counter indices for each sketch row, using multiply-shift hashing."""
        for row in range(self.depth):
            cells = keys * np.uint64(pow(0x9E3779B97F4A7C15, row + 1, 1 << 64))
            cells >>= 32
            cells *= np.uint64(self.width)
            cells >>= 32
            yield cells.view(np.int64)


def unpack_column(table: pa.Table, column: str, dtype: type = np.uint32) -> np.ndarray:
    """Unpack a binary column produced by ``CountMin.by_slice`` into a flat array."""
    return flatten_bytes(table[column].combine_chunks())[0].view(dtype)
