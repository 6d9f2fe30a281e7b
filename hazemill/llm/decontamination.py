"""Finds benchmark passages in documents by Wu-Manber search over words.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994). The last few words in the search
window are hashed. A shift table gives how far the window can advance without missing a match. Where the
shift is zero, the same hash selects the candidate patterns that end in such a block, and these are
compared word by word. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from hazemill.llm.arrays import (
    binary_array,
    flatten_bytes,
    merge_spans,
    lengths_to_offsets,
    slices,
    split_words,
    spread,
    text_as_bytes,
    make_text_udf,
)
from hazemill.llm.frames import stored, unwrap_rows, wrap_rows

# Lower-cases A-Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
# The search is vectorised over lanes of this many words, all of which advance together.
_LANE_WORDS = 128
_COMPARISONS_PER_BATCH = 1 << 18
# Per-item overhead on top of the text size, so that a block of empty items is bounded too.
_BYTES_PER_ITEM = 16
_MATCH_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)
# With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
_MERGE_SPANS_SQL = """zip_with(
    filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]),
    filter(ends, (stop, i) -> i = size(ends) - 1 OR stop < starts[i + 1]),
    (start, stop) -> named_struct('start', start, 'end', stop))"""


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate every row of ``docs`` with the spans that match ``benchmark`` (``item_id``, ``text``).

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The patterns
    are an item's n-grams of ``window_words`` words; a shorter item is a single pattern. Adds ``n_words``,
    ``hit_spans`` (merged half-open ranges of matched words), ``n_hit`` (matched word count), ``item_ids``
    (distinct, as sorted strings) and ``contaminated``, replacing columns of the same names.

    The benchmark is sent to tasks in blocks of about ``block_bytes`` of text, each of which requires one
    pass over the documents. Null texts have no words. An item with a null id still matches but is omitted
    from ``item_ids``. Duplicate documents are preserved, and benchmark items are deduplicated.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_as_bytes(col("text")).alias("text")
    ).distinct()
    df = wrap_rows(docs)
    for block_index, block in enumerate(_iter_blocks(items, block_bytes)):
        search_udf = make_text_udf(
            _BenchmarkIndex(block, window_words).search, _MATCH_SCHEMA, limit=4 << 20
        )
        matches = array(search_udf(col("row.text")))
        df = (
            stored(df).withColumn("found", concat("found", matches))
            if block_index
            else df.withColumn("found", matches)
        )

    spans = flatten("found.spans")
    df = df.withColumns(
        {"starts": sort_array(spans["start"]), "ends": sort_array(spans["end"])}
    )
    return unwrap_rows(
        df.withColumn("spans", expr(_MERGE_SPANS_SQL)),
        n_words=col("found")[0].n_words,
        hit_spans=col("spans"),
        n_hit=expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ),
        item_ids=sort_array(array_distinct(array_compact(flatten("found.item_ids")))),
        contaminated=size("spans") > 0,
    )


class WuManber:
    """Multi-pattern matcher for distinct, equal-length ``patterns``, given as rows of positive word ids."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = max(1, min(3, (self.length + 2) // 4))
        self._bits = min(22, max(10, (16 * len(patterns)).bit_length()))

        self._shift = np.full(1 << self._bits, self.length - self._block + 1, np.int32)
        starts = np.arange(len(patterns)) * self.length
        for end in range(self._block, self.length + 1):
            self._shift[self._block_hashes(patterns.ravel(), starts + end)] = (
                self.length - end
            )
        suffix_hashes = self._block_hashes(patterns.ravel(), starts + self.length)
        self._bucket_members = np.argsort(suffix_hashes).astype(np.int32)
        self._bucket_offsets = lengths_to_offsets(
            np.bincount(suffix_hashes, minlength=1 << self._bits)
        ).astype(np.int32)

    def occurrences(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and pattern ids of all matches in ``word_ids``, in batches."""
        ends = self.stops(word_ids)
        buckets = self._block_hashes(word_ids, ends)
        bucket_starts = self._bucket_offsets[buckets]
        bucket_sizes = self._bucket_offsets[buckets + 1] - bucket_starts
        for batch in slices(bucket_sizes, _COMPARISONS_PER_BATCH):
            starts = np.repeat(ends[batch] - self.length, bucket_sizes[batch])
            pattern_ids = self._bucket_members[
                spread(bucket_starts[batch], bucket_sizes[batch])
            ]
            for offset in range(self.length):
                is_match = (
                    word_ids[starts + offset] == self.patterns[pattern_ids, offset]
                )
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            yield starts, pattern_ids

    def stops(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate windows, where the shift is zero."""
        ends = np.arange(self.length, len(word_ids) + 1, _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(word_ids) + 1)
        candidates = [ends[:0]]
        while len(ends):
            shift = self._shift[self._block_hashes(word_ids, ends)]
            candidates.append(ends[shift == 0])
            ends = ends + np.maximum(shift, 1)
            is_active = ends < limits
            ends, limits = ends[is_active], limits[is_active]
        return np.concatenate(candidates)

    def _block_hashes(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(1, self._block + 1):
            hashes = (hashes + word_ids[ends - offset].astype(np.uint64)) * np.uint64(
                0x9E3779B97F4A7C15
            )
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)


class _BenchmarkIndex:
    """Index of a block of items, with one matcher per pattern length so that short items don't slow the rest down."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words, offsets = _words(items["text"].combine_chunks())
        self._vocabulary = words.unique()
        self._item_ids = items["item_id"].combine_chunks()
        self._searches = []

        word_ids = self._numbers(words)
        word_counts = np.diff(offsets)
        pattern_lengths = np.minimum(word_counts, window_words)
        for length in np.unique(pattern_lengths[pattern_lengths > 0]):
            item_indices = np.flatnonzero(pattern_lengths == length)
            counts = word_counts[item_indices] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[
                spread(offsets[item_indices], counts)
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            postings = np.unique((pattern_ids << 32) | np.repeat(item_indices, counts))
            self._searches.append(
                (
                    WuManber(patterns),
                    lengths_to_offsets(np.bincount(postings >> 32)),
                    postings & 0xFFFFFFFF,
                )
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``_MATCH_SCHEMA`` struct per text. Intermediate keys hold the text index in their upper 32 bits."""
        words, offsets = _words(texts)
        word_ids = self._numbers(words)
        starts = ends = item_hits = np.empty(0, np.int64)
        for matcher, item_offsets, items in self._searches:
            for match_starts, pattern_ids in matcher.occurrences(word_ids):
                text_index = np.searchsorted(offsets, match_starts, "right") - 1
                in_bounds = match_starts + matcher.length <= offsets[text_index + 1]
                positions = ((text_index << 32) + match_starts - offsets[text_index])[
                    in_bounds
                ]
                starts, ends = merge_spans(
                    np.append(starts, positions),
                    np.append(ends, positions + matcher.length),
                )

                text_index, pattern_ids = np.divmod(
                    np.unique(((text_index << 32) | pattern_ids)[in_bounds]), 1 << 32
                )
                item_starts = item_offsets[pattern_ids]
                counts = np.diff(item_offsets)[pattern_ids]
                item_hits = np.union1d(
                    item_hits,
                    np.repeat(text_index << 32, counts)
                    | items[spread(item_starts, counts)],
                )

        def group_by_text(keys: np.ndarray, values: pa.Array) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                np.searchsorted(keys >> 32, np.arange(len(texts) + 1)), values
            )

        spans = pa.StructArray.from_arrays(
            [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
        )
        fields = {
            "n_words": np.diff(offsets),
            "spans": group_by_text(starts, spans),
            "item_ids": group_by_text(
                item_hits, self._item_ids.take(item_hits & 0xFFFFFFFF)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Map each word to its 1-based vocabulary id, or 0 if it is out of vocabulary."""
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    return split_words(
        binary_array(
            np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8),
            offsets,
        )
    )


def _iter_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Yield ``items`` in at least one block. Each is measured before collection and hash-partitioned if too large."""
    total_bytes, count = items.agg(
        F.sum(octet_length("text") + _BYTES_PER_ITEM), F.count("*")
    ).first()
    if count <= 1 or total_bytes <= block_bytes:
        if count or not depth:
            yield items.toArrow()
        return
    n_parts = min(count, 2 + total_bytes // block_bytes)
    partitioned = stored(
        items.withColumn(
            "part", pmod(xxhash64(lit(depth), "item_id", "text"), lit(n_parts))
        )
    )
    for part in range(n_parts):
        yield from _iter_blocks(
            partitioned.filter(col("part") == part).drop("part"), block_bytes, depth + 1
        )
