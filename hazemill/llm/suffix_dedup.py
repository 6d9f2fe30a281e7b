"""Byte-level exact substring deduplication using suffix arrays.

Spark partitions the corpus's suffixes so that all those sharing their first ``min_bytes`` bytes land in
the same shard (see ``segments``). Each shard builds its suffix array block by block (see
``suffix_array``). Occurrences of a substring are adjacent in that array, and all but the earliest are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hazemill.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    spread,
    text_as_bytes,
)
from hazemill.llm.excision import remove_repeated_windows
from hazemill.llm.frames import key_columns, unwrap_rows
from hazemill.llm.segments import find_repeated_windows
from hazemill.llm.suffix_array import SuffixSorter, find_tied_indices


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20, waves: int = 2
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at an earlier byte of the same
    document. Substrings may overlap, never span documents, and are matched against the original input.

    Returns every row of ``docs`` with ``kept`` (the remaining bytes, which may split a character),
    ``n_bytes``, ``n_removed`` and ``removed_spans`` (maximal half-open byte ranges); these replace
    columns of the same names. A null text is treated as empty, and texts are never truncated. Null ids sort
    last. Rows with the same id and text count as one document; other rows that share an id are ordered by hash.
    """
    content = text_as_bytes(col("text")).alias("content")
    spans = docs.select(*key_columns(), lit(0).cast("long").alias("start"), content)
    rows = remove_repeated_windows(
        docs,
        find_repeated_windows(spans, ByteSequence, min_bytes, shard_bytes, waves),
        ByteSequence,
        min_bytes,
    )
    result = col("cut")
    return unwrap_rows(
        rows,
        kept=result.kept,
        n_bytes=result.n_units,
        n_removed=result.n_removed,
        removed_spans=result.spans,
    )


class ByteSequence:
    """A ``segments.UnitSequence`` whose units are bytes."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = flatten_bytes(texts)
        self.byte_offsets = self.offsets

    def values(self) -> np.ndarray:
        return self.data

    def byte_positions(self, units: np.ndarray) -> np.ndarray:
        return units

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges. They may overlap, so split at every boundary and assemble each from the chunks."""
        bounds = np.sort(np.concatenate([[0], starts, ends]))
        start_idx = np.searchsorted(bounds, starts)
        end_idx = np.searchsorted(bounds, ends)
        chunks = binary_array(self.data, bounds).take(
            spread(start_idx, end_idx - start_idx)
        )
        return binary_array(flatten_bytes(chunks)[0], lengths_to_offsets(ends - starts))

    def equal_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        sorter = SuffixSorter(self.data)
        suffixes = spread(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )
        windows = [np.empty(0, np.int64)]
        group_start_masks = [np.empty(0, bool)]
        for block in sorter.sorted_blocks(suffixes, lead=min(width, 2)):
            is_group_start = sorter.group_heads(block, width)
            repeated = find_tied_indices(is_group_start)
            windows.append(block[repeated])
            group_start_masks.append(is_group_start[repeated])
        return np.concatenate(windows), np.concatenate(group_start_masks)
