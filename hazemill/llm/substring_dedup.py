"""Word-level exact substring deduplication with a count-min sketch prefilter.

The first pass sketches the windows of each partition and merges the sketches (see ``count_min``). The
second queries the merged sketch for every window. Most are guaranteed unique and are filtered out. Only
candidate repeats are shuffled and grouped by their actual words (see ``segments``), so neither an
overestimate nor a hash collision can change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when

from hazemill.llm.arrays import (
    flatten_bytes,
    ngram_hashes,
    merge_spans,
    mix64,
    run_start_mask,
    split_batches,
    spread,
    text_as_bytes,
)
from hazemill.llm.count_min import PARTITION_SCHEMA, CountMin, unpack_column
from hazemill.llm.excision import remove_repeated_windows
from hazemill.llm.frames import KEY, key_columns, stored, unwrap_rows
from hazemill.llm.segments import TEXT_SPAN_SCHEMA, find_repeated_windows
from hazemill.operators.groups import skew_join

# Used to size the sketch from the corpus size in bytes. Inaccuracy only affects the false positive rate.
_BYTES_PER_WORD = 6
# Windows are hashed in slices that fit the CPU cache; each partition sketch covers many slices.
_SLICE_BYTES = 1 << 18
_SLICES_PER_SKETCH = 24
_SKETCH_QUERY_SCHEMA = f"{PARTITION_SCHEMA}, ids binary, starts binary"


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    depth: int = 3,
    counters_per_window: float = 4,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. An earlier occurrence starts in a document with
    a smaller ``doc_id``, or at an earlier word of the same document. Windows are matched against the original input.

    Returns every row of ``docs`` with ``text`` rewritten, plus ``n_words``, ``n_removed`` and ``removed_spans``
    (maximal half-open word ranges); these replace columns of the same names. The remaining words keep
    their spacing. A null text has no words and stays null, and texts are never truncated. Null ids sort
    last. Rows with the same id and text count as one document; other rows that share an id are ordered by hash.
    """
    texts = docs.select(*key_columns(), text_as_bytes(col("text")).alias("text"))
    candidates = stored(
        find_candidate_repeats(texts, min_words, depth, counters_per_window)
    )
    spans = stored(
        _extract_candidate_spans(skew_join(texts, candidates, ["id"]), min_words)
    )
    rows = remove_repeated_windows(
        docs,
        find_repeated_windows(spans, WordSequence, min_words, shard_bytes, waves=1),
        WordSequence,
        min_words,
    )
    result = col("cut")
    text = when(col("row.text").isNotNull(), result.kept.cast("string"))
    return unwrap_rows(
        rows,
        text=text,
        n_words=result.n_units,
        n_removed=result.n_removed,
        removed_spans=result.spans,
    )


def find_candidate_repeats(
    texts: DataFrame, width: int, depth: int, counters_per_window: float
) -> DataFrame:
    """Return the ``starts`` of windows with an estimated count of two or more, per ``id``. Has no false negatives."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    count_min = CountMin.sized_for(
        total_bytes // _BYTES_PER_WORD, depth, counters_per_window
    )

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _, _ in _iter_window_hashes(batches, width):
            yield count_min.partition_sketch(hashes)

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, ids, starts in _iter_window_hashes(batches, width):
            # Windows duplicated within this batch need no sketch lookup. Partition them by document
            # into negative slice ids so that a hot key doesn't skew its sketch slice.
            is_duplicate = _duplicate_mask(hashes)
            yield count_min.by_slice(
                hashes[~is_duplicate],
                ids=ids[~is_duplicate],
                starts=starts[~is_duplicate],
            )
            yield partition_by_document(ids[is_duplicate], starts[is_duplicate])

    def partition_by_document(ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        partitioned = count_min.by_slice(
            mix64(ids.view(np.uint64)), ids=ids, starts=starts
        )
        return partitioned.set_column(
            0, "slice", pa.array(-1 - partitioned["slice"].to_numpy())
        )

    def filter_candidates(queries: pa.Table, counters: pa.Table) -> pa.Table:
        if not len(counters):
            return queries
        repeated = np.flatnonzero(
            count_min.is_repeated(counters, unpack_column(queries, "keys"))
        )
        return pa.table(
            partition_by_document(
                *(values[repeated] for values in _unpack_positions(queries))
            )
        )

    sketch = stored(
        count_min.merged(texts.mapInArrow(build_sketches, PARTITION_SCHEMA))
    )
    # Sort for determinism, so a retried task routes every window to the same partition as before.
    queries = texts.sortWithinPartitions(KEY).mapInArrow(
        build_queries, _SKETCH_QUERY_SCHEMA
    )
    candidates = (
        queries.groupBy("slice")
        .cogroup(sketch.groupBy("slice"))
        .applyInArrow(filter_candidates, _SKETCH_QUERY_SCHEMA)
    )
    return (
        candidates.drop("keys")
        .groupBy("slice")
        .applyInArrow(_group_starts_by_id, "id long, starts array<int>")
    )


class WordSequence:
    """A ``segments.UnitSequence`` whose units are words."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = flatten_bytes(texts)
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, self.byte_offsets)

    def values(self) -> np.ndarray:
        """Hash each word by summing the hashes of its eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).view(np.uint64)
            return mix64(
                (uint64_view[starts] << 64 - 8 * np.minimum(remaining, 8)) + remaining
            )

        hashes = hash_chunks(self._starts, self._ends)
        long_words = np.flatnonzero(self._ends - self._starts > 8)
        extra_chunks = (self._ends[long_words] - self._starts[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self._starts[word_idx] + 8 * spread(1, extra_chunks),
                self._ends[word_idx],
            ),
        )
        return hashes

    def byte_positions(self, units: np.ndarray) -> np.ndarray:
        return np.append(self._starts, len(self.data))[units]

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        data = self.data.tobytes()
        ranges = zip(self._starts[starts].tolist(), self._ends[ends - 1].tolist())
        return pa.array([data[start:end] for start, end in ranges], pa.binary())

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of windows in each text."""
        return np.maximum(np.diff(self.offsets) - width + 1, 0)

    def equal_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Group duplicate windows. Compares raw text, so words must be separated by single spaces."""
        windows = spread(self.offsets[:-1], self.window_counts(width))
        codes = (
            self.cut(windows, windows + width).dictionary_encode().indices.to_numpy()
        )
        repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
        repeated = repeated[np.argsort(codes[repeated])]
        return windows[repeated], run_start_mask(codes[repeated])


def _iter_window_hashes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[list[np.ndarray]]:
    """Yield the hash, document id and start of every window, processing a bounded amount of text at a time."""

    def hash_slice(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = WordSequence(batch["text"])
        counts = words.window_counts(width)
        hashes = mix64(
            ngram_hashes(words.values(), width)[spread(words.offsets[:-1], counts)]
        )
        return (
            hashes,
            np.repeat(batch["id"].to_numpy(), counts),
            spread(0, counts).astype(np.int32),
        )

    for slices in batched(
        split_batches(batches, "text", _SLICE_BYTES), _SLICES_PER_SKETCH
    ):
        yield [np.concatenate(column) for column in zip(*map(hash_slice, slices))]


def _unpack_positions(queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return unpack_column(queries, "ids", np.int64), unpack_column(
        queries, "starts", np.int32
    )


def _group_starts_by_id(answers: pa.Table) -> pa.Table:
    ids, starts = _unpack_positions(answers)
    ids, doc_idx = np.unique(ids, return_inverse=True)
    positions = np.sort((doc_idx << 32) + starts)
    positions = positions[run_start_mask(positions)]
    offsets = np.searchsorted(positions, np.arange(len(ids) + 1) << 32)
    return pa.table(
        {
            "id": ids,
            "starts": pa.ListArray.from_arrays(offsets, positions.astype(np.int32)),
        }
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    repeat_idx = np.flatnonzero(~run_start_mask(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[repeat_idx]] = is_duplicate[order[repeat_idx - 1]] = True
    return is_duplicate


def _extract_candidate_spans(candidates: DataFrame, width: int) -> DataFrame:
    """Extract the words covered by each run of candidate windows, joined by single spaces."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = WordSequence(batch["text"])
            doc_idx = np.repeat(
                np.arange(len(batch)), batch["starts"].value_lengths().to_numpy()
            )
            start = batch["starts"].flatten().to_numpy()
            # Texts with the same id share candidates, so a start may be out of bounds for this text.
            positions = ((doc_idx << 32) + start)[
                start < words.window_counts(width)[doc_idx]
            ]
            run_start, run_end = merge_spans(positions, positions + 1)
            doc_idx = run_start >> 32
            start = run_start & 0xFFFFFFFF
            first_word = words.offsets[doc_idx] + start
            texts = words.cut(
                first_word, first_word + run_end - run_start + width - 1
            ).to_pylist()
            content = pa.array([b" ".join(text.split()) for text in texts], pa.binary())
            yield pa.record_batch(
                [*batch.select(KEY).take(doc_idx).columns, start, content],
                [*KEY, "start", "content"],
            )

    return candidates.mapInArrow(extract_spans, TEXT_SPAN_SCHEMA)
