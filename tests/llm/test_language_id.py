"""Tests for language identification against a reference PPM coder and held-out data. Languages are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hazemill.llm import queries
from hazemill.llm.language_id import (
    code_lengths,
    identify_language,
    train_language_models,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

TRAINING_DOCS = [
    (seed, generate_text(seed, 150, lang), lang)
    for lang in SYLLABLES
    for seed in range(4)
]
NGRAM_ORDER = 3


@pytest.fixture(scope="module")
def trees(spark):
    invalid_rows = [
        (None, None, "dd"),
        (90, "", "ee"),
        (91, "words without a language", None),
    ]
    return train_language_models(
        with_clashing_columns(documents(spark, TRAINING_DOCS + invalid_rows)),
        NGRAM_ORDER,
    )


def compute_reference_code_length(training_texts: list[str], text: str) -> float:
    def extract_ngrams(sample: str) -> list[tuple[bytes, int]]:
        padded = b"\xff" * NGRAM_ORDER + sample.encode()
        return [
            (padded[i - NGRAM_ORDER : i], padded[i])
            for i in range(NGRAM_ORDER, len(padded))
        ]

    counts = defaultdict(Counter)
    for context, byte in (
        ngram for sample in training_texts for ngram in extract_ngrams(sample)
    ):
        for backoff in range(NGRAM_ORDER + 1):
            counts[context[backoff:]][byte] += 1

    def compute_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(NGRAM_ORDER + 1):
            if symbol_counts := {
                symbol: n
                for symbol, n in counts[context[backoff:]].items()
                if symbol not in excluded
            }:
                total = sum(symbol_counts.values()) + len(symbol_counts)
                if byte in symbol_counts:
                    return escape_prob * symbol_counts[byte] / total
                escape_prob *= len(symbol_counts) / total
                excluded |= set(symbol_counts)
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(compute_probability(*ngram)) for ngram in extract_ngrams(text)
    )


def test_code_lengths_match_reference_coder(trees):
    texts = [
        generate_text(50, 40, "aa"),
        "k",
        "",
        generate_text(51, 40, "cc"),
        EDGE_CASE_TEXTS[5],
        "",
    ]
    expected = [
        [
            compute_reference_code_length(
                [
                    doc_text
                    for _, doc_text, doc_lang in TRAINING_DOCS
                    if doc_lang == lang
                ],
                text,
            )
            for text in texts
        ]
        for lang in trees
    ]
    assert list(trees) == list(SYLLABLES)
    assert code_lengths(pa.array(texts), list(trees.values())) == pytest.approx(
        np.array(expected)
    )


def test_probabilities_sum_to_one_with_and_without_pruning(spark, trees):
    pruned_trees = train_language_models(
        documents(spark, TRAINING_DOCS), NGRAM_ORDER, max_grams=450
    )
    for tree in (trees["aa"], pruned_trees["aa"], pruned_trees["cc"]):
        for context in (b"kal", b"zzz", b"\xff\xff\xff", b"q m"):
            assert np.exp2(
                -tree.bits((int.from_bytes(context) << 8) + np.arange(256))
            ).sum() == pytest.approx(1)


def test_predicts_language_from_full_text_for_every_row(spark, trees):
    long_text = generate_text(1, 2_000, "aa") + " " + generate_text(2, 30_000, "bb")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text, "aa"),
        (None, generate_text(3, 9, "cc"), None),
        (None, generate_text(3, 9, "cc"), None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    predictions = collect_sorted_tuples(
        identify_language(docs_df, trees), "doc_id", "lang_pred", "score"
    )
    assert [
        doc_id for doc_id, lang, score in predictions if (lang, score) == ("und", 0)
    ] == [0, 1, 2, 4]
    assert [lang for doc_id, lang, _ in predictions if doc_id in (None, 10)] == [
        "cc",
        "cc",
        "bb",
    ]
    assert all(0 <= score <= 1 for _, _, score in predictions)


def test_tie_resolves_to_first_language(spark, trees):
    predictions_df = identify_language(
        documents(spark, [(1, "kalo")]), {"a": trees["aa"], "b": trees["aa"]}
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("a", 0.5)]


def test_handles_empty_inputs(spark, trees):
    assert identify_language(documents(spark, []), trees).collect() == []
    predictions_df = identify_language(
        documents(spark, [(1, "kalo")]), train_language_models(documents(spark, []))
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_held_out_accuracy(spark, sample):
    labels = dict(
        collect_sorted_tuples(
            queries.read_table(spark, sample, "documents").dropna(), "doc_id", "lang"
        )
    )
    held_out = [
        row
        for row in collect_dicts(queries.language_predictions(spark, sample))
        if row["held_out"]
    ]
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in held_out
        if row["doc_id"] in labels
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97
