"""Co-locates identical text windows in one task without shuffling a row per window.

A window's anchor (minimizer) is the minimum hash of the short n-grams it contains, so identical windows
have the same anchor. Adjacent windows usually share an anchor and are shuffled together as one segment,
so the shuffle is a few times the size of the text instead of ``width`` times. The anchor determines the
shard, and each shard is small enough to search in memory.

Two measures limit skew. Segments are deduplicated map-side, so only the earliest copy's content is
shuffled. Shards that are still oversized, because many distinct windows contain one common phrase, are
re-segmented with a longer anchor, up to the full window, instead of being shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, octet_length, struct

from hazemill.llm.arrays import (
    byte_lengths,
    ngram_hashes,
    mix64,
    run_start_mask,
    split_batches,
)
from hazemill.llm.frames import KEY, stored, union_all

TEXT_SPAN_SCHEMA = "id long, version int, start long, content binary"
_RUN_COLUMNS = ["id", "version", "start", "windows"]
_RUN_SCHEMA = "id long, version int, start long, windows long"

# Anchor length at each level, as a fraction of the window width.
_ANCHOR_FRACTIONS = (0.16, 0.5, 0.85, 1.0)
# A shard is oversized when it exceeds this multiple of its target size.
_CROWDED = 2
# Maximum number of oversized shards to re-segment, largest first. The rest are searched as is.
_MAX_LISTED_SHARDS = 500_000
# Anchors are computed on slices that fit in the CPU cache; deduplication runs across many slices at once.
_SLICE_BYTES = 1 << 16
_SLICES_PER_BATCH = 64


class UnitSequence(Protocol):
    """Texts represented as one sequence of units, such as bytes or words. Windows never cross text boundaries."""

    # The concatenated bytes of all texts, and each text's start offset in bytes and in units.
    data: np.ndarray
    byte_offsets: np.ndarray
    offsets: np.ndarray

    def __init__(self, texts: pa.Array) -> None: ...

    def values(self) -> np.ndarray:
        """Return a numeric value for each unit. Identical units have the same value."""

    def byte_positions(self, units: np.ndarray) -> np.ndarray:
        """Return the byte offsets of ``units`` in ``data``. One past the last unit maps to the end of ``data``."""

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text of each range of units."""

    def equal_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of windows that occur at least twice, grouped by content, and a mask of group starts."""


def find_repeated_windows(
    spans: DataFrame,
    units: type[UnitSequence],
    width: int,
    shard_bytes: int,
    waves: int,
) -> DataFrame:
    """Return the ``runs`` of windows that also occur earlier in the corpus, for each document that has any.

    ``spans`` has ``TEXT_SPAN_SCHEMA``: a document's ``content`` beginning at unit offset ``start``. A run is
    ``windows`` consecutive windows from ``start``. Shards are shuffled in ``waves`` passes; more waves
    need less disk space but more scans.
    """
    run_dfs = []
    for anchor_length in sorted(
        {math.ceil(width * fraction) for fraction in _ANCHOR_FRACTIONS}
    ):
        total_bytes = spans.agg(F.sum(octet_length("content"))).first()[0] or 0
        overlap_factor = 1 + 2 * (width - 1) / (width - anchor_length + 2)
        segmenter = _Segmenter(
            units,
            width,
            anchor_length,
            shards=1 + int(total_bytes * overlap_factor / shard_bytes),
        )
        oversized = (
            segmenter.crowded_shards(spans, _CROWDED * shard_bytes)
            if anchor_length < width
            else np.empty(0, np.int64)
        )

        for wave in range(waves):
            segments = segmenter.segments(
                spans, partial(_is_in_wave, wave, waves, oversized)
            )
            run_dfs.append(
                stored(
                    segments.groupBy("shard").applyInArrow(
                        segmenter.searcher(), _RUN_SCHEMA
                    )
                )
            )
        if not len(oversized):
            break
        remaining_df = stored(
            segmenter.segments(spans, partial(np.isin, test_elements=oversized))
        )
        run_dfs.append(remaining_df.filter("content IS NULL").select(_RUN_COLUMNS))
        spans = remaining_df.filter("content IS NOT NULL").drop("windows", "shard")
        waves = 1
    return (
        union_all(run_dfs)
        .groupBy(KEY)
        .agg(collect_set(struct("start", "windows")).alias("runs"))
    )


@dataclass(frozen=True)
class _Segmenter:
    """Splits text spans into segments and assigns them to shards, for one anchor length."""

    units: type[UnitSequence]
    width: int
    anchor: int
    shards: int

    def segments(
        self, spans: DataFrame, wanted: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Return the segments in the shards selected by ``wanted``. Known duplicates have null ``content``."""
        # Sort for determinism, so that a retried task sends every segment to the same shard.
        sorted_spans = spans.sortWithinPartitions(*KEY, "start")
        return sorted_spans.mapInArrow(
            partial(self._batches, wanted), f"{_RUN_SCHEMA}, shard long, content binary"
        )

    def crowded_shards(self, spans: DataFrame, capacity: int) -> np.ndarray:
        """Return the ids of the shards that would receive more than ``capacity`` bytes."""

        def sum_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = pa.table(
                {"shard": np.empty(0, np.int64), "size": np.empty(0, np.int64)}
            )
            for batch in self._batches(lambda shard: shard >= 0, batches):
                batch_sizes = pa.table(
                    [batch["shard"], byte_lengths(batch["content"])],
                    schema=sizes.schema,
                )
                by_shard = pa.concat_tables([sizes, batch_sizes]).group_by(
                    "shard", use_threads=False
                )
                totals = by_shard.aggregate([("size", "sum")])
                sizes = pa.table(
                    [totals["shard"], totals["size_sum"]], schema=sizes.schema
                )
            yield from sizes.filter(pc.field("size") > 0).to_batches()

        sizes = (
            spans.mapInArrow(sum_sizes, "shard long, size long")
            .groupBy("shard")
            .agg(F.sum("size").alias("size"))
        )
        oversized = (
            sizes.filter(col("size") > capacity)
            .orderBy(desc("size"))
            .limit(_MAX_LISTED_SHARDS)
        )
        return oversized.toArrow()["shard"].to_numpy()

    def searcher(self) -> Callable[[pa.Table], pa.Table]:
        """Return a function that finds the runs of duplicate windows in a shard, excluding first occurrences."""

        def find_duplicate_runs(segments: pa.Table) -> pa.Table:
            if segments["content"].null_count:
                return segments.select(_RUN_COLUMNS)
            segments = segments.filter(
                self._anchor_recurs(segments["content"].combine_chunks())
            )
            text = self.units(segments["content"].combine_chunks())
            windows, is_group_start = text.equal_windows(self.width)
            positions = (
                np.repeat(
                    _global_positions(segments) - text.offsets[:-1],
                    np.diff(text.offsets),
                )[windows]
                + windows
            )
            duplicates = np.sort(
                windows[
                    positions
                    > np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
                        np.cumsum(is_group_start) - 1
                    ]
                ]
            )

            segment_idx = np.searchsorted(text.offsets, duplicates, "right") - 1
            runs = np.flatnonzero(
                run_start_mask(segment_idx, duplicates - np.arange(len(duplicates)))
            )
            start = (
                segments["start"].to_numpy()[segment_idx[runs]]
                + duplicates[runs]
                - text.offsets[segment_idx[runs]]
            )
            keys = segments.select(KEY).take(segment_idx[runs])
            return pa.table(
                [*keys.columns, start, np.diff(runs, append=len(duplicates))],
                _RUN_COLUMNS,
            )

        return find_duplicate_runs

    def _anchor_recurs(self, contents: pa.Array) -> np.ndarray:
        """Return a mask of the segments whose anchor repeats in the shard. Only these can have duplicate windows."""
        text = self.units(contents)
        hashes = ngram_hashes(text.values(), self.anchor)
        bounds = np.column_stack(
            [text.offsets[:-1], text.offsets[1:] - self.anchor + 1]
        ).ravel()
        anchors = np.minimum.reduceat(hashes, bounds[:-1])[::2]
        occurrences = np.sort(
            hashes[hashes == np.repeat(anchors, np.diff(text.offsets))[: len(hashes)]]
        )
        return (
            np.searchsorted(occurrences, anchors, "right")
            - np.searchsorted(occurrences, anchors)
            > 1
        )

    def _batches(
        self,
        wanted: Callable[[np.ndarray], np.ndarray],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in batched(
            split_batches(batches, "content", _SLICE_BYTES), _SLICES_PER_BATCH
        ):
            yield from self._settle_copies(
                pa.concat_batches([self._cut(chunk, wanted) for chunk in chunks])
            )

    def _cut(
        self, spans: pa.RecordBatch, wanted: Callable[[np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        text = self.units(spans["content"])
        hashes = ngram_hashes(text.values(), self.anchor)
        anchors = _sliding_minimum(hashes, self.width - self.anchor + 1)
        is_boundary = run_start_mask(anchors)
        # A repeating phrase keeps the same anchor. Split where it recurs so the segments can be deduplicated.
        anchor_positions = np.flatnonzero((hashes[: len(anchors)] == anchors)[:-1])
        is_boundary[
            anchor_positions[np.diff(anchor_positions, prepend=0) > self.width // 8] + 1
        ] = True
        is_boundary[text.offsets[text.offsets < len(anchors)]] = True

        starts = np.flatnonzero(is_boundary)
        span_idx = np.searchsorted(text.offsets, starts, "right") - 1
        n_windows = np.minimum(
            np.diff(starts, append=len(anchors)),
            text.offsets[span_idx + 1] - self.width + 1 - starts,
        )
        shard = self._shard_of(anchors[starts])
        mask = (n_windows > 0) & wanted(shard)
        starts, span_idx, n_windows, shard = (
            starts[mask],
            span_idx[mask],
            n_windows[mask],
            shard[mask],
        )

        keys = [spans[name].to_numpy()[span_idx] for name in KEY]
        doc_offsets = (
            spans["start"].to_numpy()[span_idx] + starts - text.offsets[span_idx]
        )
        content = text.cut(starts, starts + n_windows + self.width - 1)
        return pa.record_batch(
            [*keys, doc_offsets, n_windows, shard, content],
            [*_RUN_COLUMNS, "shard", "content"],
        )

    def _settle_copies(self, segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each segment's first occurrence, then its duplicates, assigned to negative shard ids by document."""
        content_ids = segments["content"].dictionary_encode().indices.to_numpy()
        positions = _global_positions(segments)
        order = np.lexsort((positions, content_ids))
        is_first = run_start_mask(content_ids[order])
        yield segments.take(order[is_first])

        duplicates = segments.select(_RUN_COLUMNS).take(
            order[~is_first & run_start_mask(positions[order])]
        )
        shard = pa.array(
            -1 - self._shard_of(duplicates["id"].to_numpy().view(np.uint64))
        )
        yield duplicates.append_column("shard", shard).append_column(
            "content", pa.nulls(len(duplicates), pa.binary())
        )

    def _shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % np.uint64(self.shards)).astype(np.int64)


def _is_in_wave(
    wave: int, waves: int, crowded: np.ndarray, shard: np.ndarray
) -> np.ndarray:
    return (shard % waves == wave) & ~np.isin(shard, crowded)


def _global_positions(segments: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return positions that sort segments by document and start. Add an offset to get a later unit's position."""
    ids = segments["id"].to_numpy()
    versions = segments["version"].to_numpy()
    order = np.lexsort((versions, ids))
    doc_rank = np.empty(len(ids), np.int64)
    doc_rank[order] = np.cumsum(run_start_mask(ids[order], versions[order]))
    return (doc_rank << 32) + segments["start"].to_numpy()


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        shifted = values[step:]
        values = np.minimum(values[: len(shifted)], shifted)
        window_size += step
    return values
