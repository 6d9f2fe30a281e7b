"""Tests for SimHash near-duplicate grouping against an all-pairs comparison, using synthetic texts."""

from __future__ import annotations

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from hazemill.llm import queries
from hazemill.llm.frames import WORD_PATTERN
from hazemill.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_dataframe, collect_sorted_tuples


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while (
        labels
        != (min_neighbor_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_neighbor_labels
    return labels.tolist()


def build_near_duplicate_matrix(fingerprints: list[int]) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= 4


def test_fingerprint_matches_reference():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "A b",
        "a B c d",
        "a b c d É",
        "a b a b a b a",
        generate_text(1, 70_000),
    ]:
        assert fingerprint(text.encode(), 4) % 2**64 == compute_reference_fingerprint(
            text
        )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    cluster = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(3, 7)))
        for _ in range(500)
    }
    chain = {(1 << 4 * length) - 1 for length in range(17)}
    fingerprints = sorted(cluster | chain | {rng.getrandbits(64) for _ in range(200)})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    edges = collect_sorted_tuples(
        find_near_duplicate_edges(
            make_dataframe(spark, "fingerprint long", zip(signed)),
            max_distance=4,
            bucket_capacity=40,
        )
    )
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for a, b in set(edges):
        adjacency[signed.index(a), signed.index(b)] = adjacency[
            signed.index(b), signed.index(a)
        ] = True
    assert label_connected_components(adjacency) == label_connected_components(
        build_near_duplicate_matrix(fingerprints)
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        (5, long_text),
        (3, long_text.upper() + " end"),
        (None, long_text),
        (7, None),
        (6, " "),
        (None, "alone"),
    ]
    rows += [(8, "twice"), (8, "twice"), (8, "another text under the same id")]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[5],
        rows[1],
        rows[4],
        rows[8],
        rows[6],
    ]


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_query_matches_all_pairs_comparison(spark, sample):
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            queries.read_table(spark, sample, "documents"), "doc_id", "text"
        )
    )
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    root_indices = label_connected_components(build_near_duplicate_matrix(fingerprints))
    expected = [
        (doc_id, f"{value:016x}", doc_ids[root_index])
        for doc_id, value, root_index in zip(doc_ids, fingerprints, root_indices)
    ]
    assert collect_sorted_tuples(queries.simhash_components(spark, sample)) == expected
