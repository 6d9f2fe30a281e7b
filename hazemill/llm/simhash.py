"""Near-duplicate detection using SimHash fingerprints.

If fingerprints that differ in at most ``d`` bits are split into blocks, at most ``d`` blocks differ.
Fingerprints are therefore bucketed on every combination of all but ``d`` blocks, and the Hamming distance is
verified within each bucket (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).

Exact duplicates share a fingerprint and are processed once. Buckets that are still oversized are split
recursively on their unmasked bits until all fit. This preserves connectivity without emitting every pair:
each task emits one edge per fingerprint, pointing to the smallest fingerprint in its local component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hazemill.llm.arrays import run_start_mask, make_text_udf
from hazemill.llm.frames import (
    KEY,
    key_columns,
    stored,
    union_all,
    unwrap_rows,
    wrap_rows,
)
from hazemill.operators.components import connected_components
from hazemill.operators.groups import skew_join, split_skewed_groups, top_per_key

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
# One mask per bit of a signed 64-bit integer.
_BIT_MASKS = [*(1 << bit for bit in range(63)), -(1 << 63)]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_capacity: int = 2048,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns, for each row of ``docs``: ``frames.KEY``, ``doc_id``, ``fingerprint`` (64 bits in a long),
    ``component_id`` (the smallest ``doc_id`` in its group) and ``is_first``, which flags one document
    per group. Other columns are ignored. A text shorter than a shingle is treated as one shingle. Null
    and blank texts have fingerprint zero and are linked like any other. Null ids sort last, and rows with
    the same id and text get identical results.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    members = _assign_components(fingerprints, max_distance, bucket_capacity)
    labels = skew_join(members.drop("first"), _leaders(members), ["component"])
    return skew_join(fingerprints, labels, ["fingerprint"]).selectExpr(
        *KEY,
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "id = first.id AND version = first.version AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_capacity: int = 2048,
) -> DataFrame:
    """Return the unmodified row with the smallest ``doc_id`` in each group (see ``group_near_duplicates``)."""
    members = _assign_components(
        _fingerprint_documents(docs, shingle_words), max_distance, bucket_capacity
    )
    leader_keys = _leaders(members).select("first.*").select(KEY)
    deduplicated = top_per_key(
        wrap_rows(docs, *key_columns()), KEY, [F.hash(col("row").cast("string"))]
    )
    return unwrap_rows(deduplicated.join(leader_keys, KEY, "left_semi"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes, with A-Z lowercased."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_capacity: int
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct ``fingerprints`` that give the same components as all close pairs."""
    # Any bucket over this capacity has more than max_distance unmasked bits, so it can always be split.
    capacity = max(bucket_capacity, 2**max_distance)
    num_rows = fingerprints.count()
    masks = _choose_initial_masks(num_rows, max_distance, capacity)

    @arrow_udf("array<long>")
    def refine_masks(parent_masks: pa.Array) -> pa.Array:
        encoded = parent_masks.dictionary_encode()
        refined = [
            _build_masks(mask, max_distance + 1, max_distance)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)

    def find_shard_edges(entries: pa.Table) -> pa.Table:
        return _find_spanning_edges(entries, max_distance)

    entries = fingerprints.withColumn("mask", explode(lit(masks).cast("array<long>")))
    num_rows, edges = num_rows * len(masks), []
    while True:
        entries = entries.withColumn(
            "bucket", col("fingerprint").bitwiseAND(col("mask"))
        )
        small, skewed = split_skewed_groups(entries, ["mask", "bucket"], capacity)
        shard = pmod(xxhash64("mask", "bucket"), lit(1 + num_rows // capacity))
        edges.append(
            small.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(find_shard_edges, "a long, b long")
        )
        if skewed is None:
            return union_all(edges)
        entries = stored(
            skewed.select(
                "fingerprint", explode(refine_masks("mask")).alias("mask")
            ).distinct()
        )
        num_rows = entries.count()


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_udf = make_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )
    return stored(
        docs.select(
            *key_columns(), "doc_id", fingerprint_udf(col("text")).alias("fingerprint")
        )
    )


def _assign_components(
    fingerprints: DataFrame, max_distance: int, bucket_capacity: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and its ``component``."""
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*KEY, "doc_id")).alias("first")
        )
    )
    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, bucket_capacity
    )
    labeled = distinct.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    return stored(labeled.withColumn("component", coalesce("component", "fingerprint")))


def _leaders(members: DataFrame) -> DataFrame:
    return members.groupBy("component").agg(F.min("first").alias("first"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _choose_initial_masks(
    num_fingerprints: int, max_distance: int, capacity: int
) -> list[int]:
    """Build masks from the fewest blocks for which random fingerprints fill at most a quarter of a bucket."""
    for num_blocks in count(max_distance + 1):
        if (
            num_fingerprints / 2 ** (64 * (num_blocks - max_distance) / num_blocks)
            <= capacity / 4
        ):
            return _build_masks(0, num_blocks, max_distance)


def _build_masks(parent_mask: int, num_blocks: int, max_distance: int) -> list[int]:
    """Extend ``parent_mask`` so that close fingerprints matching on it also match on at least one new mask."""
    free_bits = [bit for bit in _BIT_MASKS if not parent_mask & bit]
    block_masks = [sum(free_bits[block::num_blocks]) for block in range(num_blocks)]
    return [
        parent_mask | sum(subset)
        for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def _find_spanning_edges(entries: pa.Table, max_distance: int) -> pa.Table:
    nodes, row_to_node = np.unique(entries["fingerprint"], return_inverse=True)
    root = np.arange(len(nodes))
    for pairs in batched(_find_close_pairs(entries, max_distance), 64):
        a, b = row_to_node[np.concatenate(pairs, axis=1)]
        while (needs_union := root[a] != root[b]).any():
            a, b = root[a[needs_union]], root[b[needs_union]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    has_parent = root != np.arange(len(nodes))
    return pa.table({"a": nodes[has_parent], "b": nodes[root[has_parent]]})


def _find_close_pairs(entries: pa.Table, max_distance: int) -> Iterator[np.ndarray]:
    """Yield row indices of each bucket's pairs within ``max_distance``, comparing rows at offsets 1, 2, and so on."""
    masks = entries["mask"].to_numpy()
    buckets = entries["bucket"].to_numpy()
    order = np.lexsort((buckets, masks))
    sizes = np.diff(
        np.flatnonzero(run_start_mask(masks[order], buckets[order])), append=len(order)
    )
    # Sort buckets by descending size so that those still needing comparison form a prefix.
    order = order[np.argsort(-np.repeat(sizes, sizes), kind="stable")]
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)[order]
    for gap in range(1, sizes.max()):
        end = sizes[sizes > gap].sum()
        matches = np.flatnonzero(
            np.bitwise_count(fingerprints[: end - gap] ^ fingerprints[gap:end])
            <= max_distance
        )
        yield order[np.stack([matches, matches + gap])]
