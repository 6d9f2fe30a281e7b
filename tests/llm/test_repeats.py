"""Tests for substring and suffix-array deduplication against a brute-force reference, using synthetic texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from collections.abc import Sequence
from itertools import compress
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hazemill.llm import queries, segments
from hazemill.llm.frames import key_columns
from hazemill.llm.substring_dedup import find_candidate_repeats, remove_repeated_words
from hazemill.llm.suffix_array import COVER, PERIOD, SuffixSorter
from hazemill.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql_definition,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples

BYTE_PATTERN_STRATEGY = st.sampled_from([b"\0", b"a", b"ab", b"\xff\0a", b"abcde" * 13])


def compute_reference_removal_masks(
    sequences: list[Sequence], width: int
) -> list[np.ndarray]:
    seen_windows, masks = set(), []
    for tokens in sequences:
        masks.append(np.zeros(len(tokens), bool))
        for start in range(len(tokens) - width + 1):
            if tokens[start : start + width] in seen_windows:
                masks[-1][start : start + width] = True
            seen_windows.add(tokens[start : start + width])
    return masks


def mask_to_spans(mask: np.ndarray) -> list[dict[str, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [{"start": start, "end": end} for start, end in boundaries.tolist()]


def make_overlapping_corpus() -> list[tuple[int | None, str | None]]:
    """Build rows in ID order: edge cases, a long text, periodic texts, and texts with shared excerpts or phrases."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        "ab " * 400,
        (generate_text(1, 25) + "\n") * 9,
    ]
    for seed in range(2, 60):
        source_text = rng.choice(texts[14:])
        start = rng.randrange(len(source_text))
        excerpt = source_text[start : start + rng.randint(60, 400)].replace(
            ". ", rng.choice([". ", ".\t "])
        )
        texts.append(
            f"{generate_text(seed, 15, 'cc')} {generate_text(1000, 12)} {generate_text(-seed, 30, 'bb')} {excerpt}"
        )
    return [
        *enumerate(texts, -5),
        *((1000 + i, texts[20]) for i in range(40)),
        (None, texts[21] + " the end"),
    ]


def make_shuffled_docs_with_duplicate(spark, rows):
    return with_clashing_columns(
        documents(spark, random.Random(1).sample([*rows, rows[25]], len(rows) + 1))
    )


def test_difference_cover_generates_all_residues():
    assert set(((COVER[:, None] - COVER) % PERIOD).ravel()) == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(BYTE_PATTERN_STRATEGY, st.integers(1, 90)), max_size=5))
def test_sorted_blocks_match_naive_suffix_array(runs):
    text = b"".join(pattern * count for pattern, count in runs)[:3000]
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), bucket_size=50)
    blocks = [block.tolist() for block in sorter.sorted_blocks(np.arange(len(text)))]
    assert sum(blocks, []) == sorted(range(len(text)), key=lambda start: text[start:])


@pytest.mark.parametrize(("width", "shard_bytes"), [(100, 20_000), (7, 1 << 20)])
def test_remove_repeated_bytes_matches_brute_force(spark, width, shard_bytes):
    rows = make_overlapping_corpus()
    encoded_texts = [(text or "").encode() for _, text in rows]
    expected = {
        doc_id: pair
        for (doc_id, _), *pair in zip(
            rows, encoded_texts, compute_reference_removal_masks(encoded_texts, width)
        )
    }
    actual = collect_dicts(
        remove_repeated_bytes(
            make_shuffled_docs_with_duplicate(spark, rows), width, shard_bytes
        )
    )
    assert len(actual) == len(rows) + 1
    for row in actual:
        text, removal_mask = expected[row["doc_id"]]
        assert (row["n_bytes"], row["n_removed"], row["removed_spans"]) == (
            len(text),
            removal_mask.sum(),
            mask_to_spans(removal_mask),
        )
        assert (row["kept"], row["runs"]) == (
            bytes(compress(text, ~removal_mask)),
            "extra",
        )


@pytest.mark.parametrize(("width", "counters"), [(20, 4), (3, 0.1)])
def test_remove_repeated_words_matches_brute_force_regardless_of_sketch_saturation(
    spark, width, counters
):
    rows = make_overlapping_corpus()
    tokenized_texts = [tuple((text or "").encode().split()) for _, text in rows]
    expected = {
        doc_id: (text, *pair)
        for (doc_id, text), *pair in zip(
            rows,
            tokenized_texts,
            compute_reference_removal_masks(tokenized_texts, width),
        )
    }
    actual = collect_dicts(
        remove_repeated_words(
            make_shuffled_docs_with_duplicate(spark, rows), width, 3, counters
        )
    )
    assert len(actual) == len(rows) + 1
    for row in actual:
        text, words, removal_mask = expected[row["doc_id"]]
        assert (row["n_words"], row["n_removed"]) == (len(words), removal_mask.sum())
        assert row["removed_spans"] == mask_to_spans(removal_mask)
        assert (row["text"] or "").encode().split() == list(
            compress(words, ~removal_mask)
        )
        assert removal_mask.any() or row["text"] == text


def test_shard_skewed_by_common_phrase_is_split_without_missing_repeats(spark):
    texts = [
        f"{generate_text(seed % 290, 9)} a phrase in every single document {generate_text(-seed % 170, 9)}"
        for seed in range(400)
    ]
    with patch.object(segments, "_CROWDED", 2), patch.object(
        segments, "stored", wraps=segments.stored
    ) as stored_spy:
        deduplicated_df = remove_repeated_bytes(
            documents(spark, enumerate(texts)), 40, shard_bytes=3_000, waves=1
        )
    assert stored_spy.call_count > 1
    removal_masks = compute_reference_removal_masks(
        [text.encode() for text in texts], 40
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "n_removed") == [
        (doc_id, mask.sum()) for doc_id, mask in enumerate(removal_masks)
    ]


def test_different_texts_with_same_id_are_separate_documents(spark):
    passage = generate_text(1, 30)
    docs_df = documents(
        spark, [(1, f"{generate_text(2, 200)} {passage}"), (1, passage)]
    )
    assert collect_sorted_tuples(remove_repeated_words(docs_df), "n_removed") == [
        (0,),
        (30,),
    ]


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    texts = [generate_text(seed, 1_019) for seed in (*range(20), 0)]
    keyed_df = documents(spark, enumerate(texts)).select(
        *key_columns(), col("text").cast("binary")
    )
    candidate_counts = Counter(
        {
            row["id"]: len(row["starts"])
            for row in collect_dicts(find_candidate_repeats(keyed_df, 20, 3, 4))
        }
    )
    assert (
        candidate_counts[0] == candidate_counts[20] == 1_000
        and candidate_counts.total() < 2_000 + 0.02 * 19_000
    )


def test_empty_input(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_repeated_words_query_matches_sql_definition(spark, sample):
    assert_same_rows(
        queries.repeated_words(spark, sample),
        run_sql_definition(sample, "repeated_words"),
    )


def test_repeated_bytes_query_matches_brute_force(spark, sample):
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            queries.read_table(spark, sample, "documents"), "doc_id", "text"
        )
    )
    texts = [(text or "").encode() for text in texts]
    expected = [
        (
            doc_id,
            len(text),
            mask.sum(),
            len(mask_to_spans(mask)),
            hashlib.sha256(bytes(compress(text, ~mask))).hexdigest(),
        )
        for doc_id, text, mask in zip(
            doc_ids, texts, compute_reference_removal_masks(texts, 100)
        )
    ]
    assert collect_sorted_tuples(queries.repeated_bytes(spark, sample)) == expected
