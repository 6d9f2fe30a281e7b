"""Blockwise suffix sorting with a difference cover.

Follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only a
sample of the suffixes is ranked globally: those whose position modulo ``PERIOD`` is in ``COVER``. Any two
positions reach sampled positions after a common shift of less than ``PERIOD``, so suffixes sharing a prefix that
long are ordered by one rank lookup, regardless of repeat length. All others are sorted one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazemill.llm.arrays import run_start_mask, slices

# Must be a power of two so that the modulo can be computed with a bit mask.
PERIOD = 64
# Difference cover: every residue modulo PERIOD is the difference of two of these values.
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
_SAMPLED_AFTER = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, COVER
)
_COMMON_SHIFT = np.argmax(_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None], axis=2)


class SuffixSorter:
    """Sorts suffixes of ``text`` in buckets of roughly ``bucket_size``."""

    def __init__(self, text: np.ndarray, bucket_size: int = 1 << 16) -> None:
        self._size = len(text)
        self._bucket_size = bucket_size
        self._lots = np.random.default_rng(0)
        self._padded = np.concatenate([text, np.zeros(PERIOD, np.uint8)])
        self._rank_sample()

    def sorted_blocks(
        self, suffixes: np.ndarray, lead: int = 2
    ) -> Iterator[np.ndarray]:
        """Yield sorted ``suffixes`` in blocks. Those with the same first ``lead`` bytes (1 or 2) share a block."""
        for bucket in self._buckets(suffixes, lead):
            ties = self._sort_by_period(bucket)
            while len(ties.open):
                ties.split(self._side_of_pivot(ties))
            yield ties.order

    def group_heads(self, block: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the first suffix with each distinct ``length``-byte prefix in a sorted ``block``."""
        data = pa.py_buffer(self._prefixes(block, f"S{length}"))
        prefixes = pa.Array.from_buffers(pa.binary(length), len(block), [None, data])
        is_group_start = np.ones(len(block), bool)
        is_group_start[1:] = pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(
            zero_copy_only=False
        )
        return is_group_start

    def _prefixes(self, suffixes: np.ndarray, dtype: str) -> np.ndarray:
        """Read the leading bytes of each suffix as a single ``dtype`` value."""
        count = max(0, len(self._padded) - np.dtype(dtype).itemsize + 1)
        return np.ndarray(count, dtype, self._padded, strides=(1,))[suffixes]

    def _buckets(self, suffixes: np.ndarray, lead: int) -> Iterator[np.ndarray]:
        prefixes = self._prefixes(suffixes, f">u{lead}").astype(np.uint16)
        for prefix_range in slices(np.bincount(prefixes), self._bucket_size):
            yield suffixes[
                np.flatnonzero(
                    (prefixes >= prefix_range.start)
                    & (prefixes <= prefix_range.stop - 1)
                )
            ]

    def _sort_by_period(self, suffixes: np.ndarray) -> _TiedSuffixGroups:
        # A fast integer presort on the first eight bytes leaves little work for the merge sort on PERIOD bytes.
        suffixes = suffixes[
            np.argsort(self._prefixes(suffixes, ">u8").astype(np.uint64))
        ]
        suffixes = suffixes[
            np.argsort(self._prefixes(suffixes, f"S{PERIOD}"), kind="stable")
        ]
        return _TiedSuffixGroups(suffixes, self.group_heads(suffixes, PERIOD))

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by their first ``PERIOD`` bytes, then by prefix doubling.

        Doubling works because a sampled position shifted by a whole period is also sampled.
        """
        sample = (np.arange(0, self._size, PERIOD)[:, None] + COVER).ravel()
        self._ranks = np.zeros(len(sample), np.int32)
        blocks = [
            self._sort_by_period(bucket)
            for bucket in self._buckets(sample[sample < self._size], 2)
        ]
        if not blocks:
            return
        ties = _TiedSuffixGroups(
            np.concatenate([b.order for b in blocks]),
            np.concatenate([b.heads for b in blocks]),
        )
        changed = np.arange(len(ties.order))
        depth = PERIOD
        while len(changed):
            group_starts = np.maximum.accumulate(
                np.where(ties.heads[changed], changed, 0)
            )
            self._ranks[_sample_index(ties.order[changed])] = group_starts
            changed = ties.open
            ties.split(self._rank_at(ties.order[changed] + depth))
            depth *= 2

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Look up sampled suffix ranks. Ranks decrease past the end of the text, so shorter suffixes sort first."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)

    def _side_of_pivot(self, ties: _TiedSuffixGroups) -> np.ndarray:
        """Compare each tied suffix with a random pivot from its group (one quicksort step), returning -1, 0 or 1."""
        members = ties.order[ties.open]
        starts = np.flatnonzero(ties.heads[ties.open])
        sizes = np.diff(starts, append=len(members))
        pivots = np.repeat(members[starts + self._lots.integers(sizes)], sizes)
        shift = _COMMON_SHIFT.take(_mod_period(members) * PERIOD + _mod_period(pivots))
        return np.sign(self._rank_at(members + shift) - self._rank_at(pivots + shift))


class _TiedSuffixGroups:
    """Partially sorted suffixes. ``heads`` marks each group's start; ``open`` indexes the suffixes still tied."""

    def __init__(self, order: np.ndarray, is_group_start: np.ndarray) -> None:
        self.order, self.heads = order, is_group_start
        self.open = find_tied_indices(is_group_start)

    def split(self, keys: np.ndarray) -> None:
        """Sort each tied group by 32-bit ``keys``, one per index in ``open``, and split it where they differ."""
        keys = (self.heads[self.open].astype(np.int64).cumsum() << 32) + keys
        key_order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[key_order])
        self.order[self.open] = self.order[self.open[key_order]]
        self.heads[self.open] = is_group_start
        self.open = self.open[find_tied_indices(is_group_start)]


def find_tied_indices(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to groups of two or more, given a mask of group starts."""
    is_singleton = is_group_start.copy()
    is_singleton[:-1] &= is_group_start[1:]
    return np.flatnonzero(~is_singleton)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _COVER_INDEX.take(_mod_period(positions))


def _mod_period(positions: np.ndarray) -> np.ndarray:
    return positions & (PERIOD - 1)
