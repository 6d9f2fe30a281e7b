"""Shared executor-side helpers for processing Arrow text as flat arrays in size-limited slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Bytes of text per slice. A longer text gets its own slice, so peak memory scales with the longest text.
SLICE_BYTES = 1 << 20


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each has about ``limit`` bytes in ``column``."""
    for batch in batches:
        for chunk in slices(byte_lengths(batch[column]), limit):
            yield batch[chunk]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Build a scalar Arrow UDF that calls ``func`` on slices of UTF-8 encoded texts and returns one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slices(byte_lengths(texts), limit)]
        )

    # Mark as nondeterministic so that a downstream filter on the result doesn't make Spark evaluate it twice.
    udf = arrow_udf(process_batch, return_type).asNondeterministic()
    return lambda text: udf(text_as_bytes(text))


def text_as_bytes(text: Column) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("binary"), lit(b""))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened words and the offsets that delimit each text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty string.
    is_nonempty = byte_lengths(words) > 0
    offsets = word_lists.offsets.to_numpy()
    return words.filter(is_nonempty), offsets - np.searchsorted(
        np.flatnonzero(~is_nonempty), offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges given by ``starts`` and ``lengths`` into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram by repeatedly doubling the window. Bytes are read eight at a time."""
    window_size = 1
    if values.dtype == np.uint8 and min(ngram_size, len(values)) >= 8:
        values = np.ndarray(len(values) - 7, "<u8", values, strides=(1,))
        window_size = 8
    hashes = values.astype(np.uint64)
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        window_size += step
        shifted_hashes = hashes[step:]
        hashes = hashes[: len(shifted_hashes)] * np.uint64(
            pow(0x9E3779B97F4A7C15, window_size, 1 << 64)
        )
        hashes += shifted_hashes
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes
