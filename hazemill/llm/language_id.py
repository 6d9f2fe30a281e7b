"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte is encoded
in the longest context in which it was observed, plus an escape cost for each longer context. Escapes follow
method C, with exclusion (Cleary and Witten, 1984; Moffat, 1990). The model is static, so a text's code
length is an exact sum over its bytes. The predicted language is the one with the shortest code length.

An n-gram is a context and its next byte, packed into one big-endian integer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    posexplode,
    when,
)

from hazemill.llm.arrays import (
    flatten_bytes,
    run_start_mask,
    split_batches,
    text_as_bytes,
    make_text_udf,
)
from hazemill.llm.frames import stored, unwrap_rows, wrap_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
# Sentinel that pads the context before a text's first byte. It never occurs in UTF-8.
_START = b"\xff"
_SLICE_BYTES = 2 << 20


def train_language_models(
    labelled: DataFrame, max_order: int = 4, max_grams: int = 1_000_000
) -> dict[str, ContextTree]:
    """Train a context tree per ``lang`` in ``labelled`` on each full ``text``, with contexts of up to 6 bytes.

    The model is sent to every task, so it is pruned to at most ``max_grams`` n-grams: the most frequent
    ones, with an equal budget per language. Rows without a language or a text are ignored, and duplicate
    rows are counted each time. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    if not 0 <= max_order <= 6:
        raise ValueError("max_order must be from 0 to 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                chunks = split_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))], "text", _SLICE_BYTES
                )
                partials = [
                    np.unique(
                        _extract_ngrams(chunk["text"], max_order)[0], return_counts=True
                    )
                    for chunk in chunks
                ]
                ngrams, index = np.unique(
                    np.concatenate([ngrams for ngrams, _ in partials]),
                    return_inverse=True,
                )
                counts = np.bincount(
                    index, np.concatenate([counts for _, counts in partials])
                ).astype(np.int64)
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )

    texts = labelled.filter(col("lang").isNotNull())
    texts = texts.select(
        col("lang").cast("string").alias("lang"),
        text_as_bytes(col("text")).alias("text"),
    )
    total = F.sum("n").alias("n")
    longest_ngrams = (
        texts.mapInArrow(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(total)
    )
    suffixes = array(
        *[
            col("gram").bitwiseAND(_byte_mask(order + 1))
            for order in range(max_order + 1)
        ]
    )
    by_order = longest_ngrams.select(
        "lang", "n", posexplode(suffixes).alias("order", "gram")
    )
    ngrams = stored(by_order.groupBy("lang", "order", "gram").agg(total))

    languages = ngrams.select("lang").distinct().count()
    if languages > MAX_LANGUAGES:
        raise ValueError(
            f"{languages} languages are more than the limit of {MAX_LANGUAGES}"
        )
    # An n-gram is never more frequent than its suffixes, so pruning by count leaves a valid tree.
    running_count = F.sum("count").over(Window.partitionBy("lang").orderBy(desc("n")))
    in_budget = (
        ngrams.groupBy("lang", "n")
        .count()
        .withColumn("fits", running_count * languages <= max_grams)
        .filter("fits")
    )
    thresholds = in_budget.groupBy("lang").agg(F.min("n").alias("threshold"))
    top_ngrams = (
        ngrams.join(broadcast(thresholds), "lang")
        .filter("n >= threshold")
        .drop("threshold")
        .toArrow()
    )
    labels = sorted(top_ngrams["lang"].unique().to_pylist())
    return {
        label: ContextTree(
            top_ngrams.filter(pc.equal(top_ngrams["lang"], label)), max_order
        )
        for label in labels
    }


def identify_language(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``code_bits`` to every row of ``docs``, based only on its full ``text``.

    ``score`` is the predicted language's probability under a uniform prior, and ``code_bits`` is the text's
    code length under that model. Ties are broken by language name. If the text is null or has no letters, or
    ``trees`` is empty, the result is ``UNDETERMINED`` with score 0 and a null code length. Duplicate rows are
    preserved, and the new columns replace any of the same names.
    """

    def predict(texts: pa.Array) -> pa.Array:
        bits = code_lengths(texts, list(trees.values()))
        min_bits = bits.min(axis=0)
        lang = pa.array(list(trees)).take(bits.argmin(axis=0))
        fields = {
            "lang": lang,
            "score": 1 / np.exp2(min_bits - bits).sum(axis=0),
            "bits": min_bits,
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "struct<lang: string, score: double, bits: double>"
    prediction = (
        make_text_udf(predict, schema, _SLICE_BYTES)(col("text"))
        if trees
        else lit(None).cast(schema)
    )
    return unwrap_rows(
        wrap_rows(docs, when(col("text").rlike(r"\p{L}"), prediction).alias("best")),
        lang_pred=coalesce("best.lang", lit(UNDETERMINED)),
        score=coalesce("best.score", lit(0.0)),
        code_bits=col("best.bits"),
    )


def code_lengths(texts: pa.Array, trees: list[ContextTree]) -> np.ndarray:
    """Return code lengths in bits per tree (rows) and text (columns). Each distinct n-gram is scored once."""
    ngrams, offsets = _extract_ngrams(texts, max(tree.max_order for tree in trees))
    encoded = pa.array(ngrams).dictionary_encode()
    # Lookups are much faster on sorted n-grams.
    unique_ngrams, rank = np.unique(encoded.dictionary, return_inverse=True)
    index = rank[encoded.indices.to_numpy()]
    non_empty = np.flatnonzero(np.diff(offsets))
    lengths = np.zeros((len(trees), len(texts)))
    for row, tree in zip(lengths, trees):
        row[non_empty] = np.add.reduceat(
            tree.bits(unique_ngrams)[index], offsets[non_empty]
        )
    return lengths


class ContextTree:
    """PPM context tree for one language, built level by level from rows of ``order``, ``gram`` and its count ``n``."""

    def __init__(self, counts: pa.Table, max_order: int) -> None:
        self.max_order = max_order
        self._levels: list[_Level] = []
        for order in range(max_order + 1):
            rows = counts.filter(pc.equal(counts["order"], order)).sort_by("gram")
            if not len(rows):
                break
            ngrams = rows["gram"].to_numpy()
            n = rows["n"].to_numpy()
            context_starts = np.flatnonzero(run_start_mask(ngrams >> 8))
            parent_counts = (
                self._levels[-1].count_of(ngrams & _byte_mask(order))
                if order
                else np.ones_like(n)
            )
            totals = np.add.reduceat(n, context_starts)
            parent_totals = np.add.reduceat(parent_counts, context_starts)
            n_symbols = np.diff(context_starts, append=len(ngrams))
            self._levels.append(
                _Level(
                    ngrams,
                    n,
                    ngrams[context_starts] >> 8,
                    totals,
                    n_symbols,
                    parent_totals,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte. In any context, the 256 probabilities sum to one."""
        bits = np.zeros(len(ngrams))
        is_encoded = np.zeros(len(ngrams), bool)
        # Number of distinct bytes excluded by a longer context, and their total count in the next shorter one.
        n_excluded, excluded_total = np.zeros((2, len(ngrams)), np.int64)
        for order, level in reversed(list(enumerate(self._levels))):
            pending = np.flatnonzero(~is_encoded)
            suffixes = ngrams[pending] & _byte_mask(order + 1)
            node, found = _search_sorted(level.contexts, suffixes >> 8)
            pending = pending[found]
            node = node[found]
            count = level.count_of(suffixes[found])

            escapes = level.kinds[node] - n_excluded[pending]
            total = level.totals[node] - excluded_total[pending] + escapes
            # Escaping from a context whose bytes are all excluded costs zero bits.
            bits[pending] += np.log2(
                np.maximum(total, 1)
                / np.maximum(np.where(count > 0, count, escapes), 1)
            )
            is_encoded[pending] = count > 0
            n_excluded[pending], excluded_total[pending] = (
                level.kinds[node],
                level.parent_totals[node],
            )
        bits[~is_encoded] += np.log2(256 - n_excluded[~is_encoded])
        return bits


@dataclass(frozen=True)
class _Level:
    """Sorted n-grams of one order with their counts, plus next-byte statistics for each context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    parent_totals: np.ndarray

    def count_of(self, ngrams: np.ndarray) -> np.ndarray:
        index, found = _search_sorted(self.grams, ngrams)
        return self.counts[index] * found


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and the offsets that delimit each text's n-grams."""
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    ngrams = np.ndarray(len(data), ">i8", padded, offset=1, strides=(1,)).astype(
        np.int64
    )
    ngrams &= _byte_mask(order + 1)
    for position in range(order):
        prefix_indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[prefix_indices] |= int.from_bytes(_START * (order - position)) << 8 * (
            position + 1
        )
    return ngrams, offsets


def _search_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    index = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return index, sorted_values[index] == values


def _byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1
