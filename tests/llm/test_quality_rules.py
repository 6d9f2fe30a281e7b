"""Tests for text statistics, robust covariance estimation and quality filtering, using synthetic texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from hazemill.llm import queries
from hazemill.llm.frames import WORD_PATTERN, stored
from hazemill.llm.quality_rules import evaluate_quality, text_statistics
from hazemill.llm.robust_covariance import chi_square_quantile, fit_robust_models
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_without_python_udfs(spark):
    repetitive_texts = [
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 9)} x {generate_text(1, 12)} y {generate_text(1, 8)}",
    ]
    repetitive_texts += ["a\n \n \na\r\na\n\n#<b>\n\x85\n\x85"]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_text(2, 20_000) + " " + generate_text(2, 50),
    ]
    stats_df = text_statistics(documents(spark, enumerate(texts)).repartition(2))
    assert [
        row[1:] for row in collect_sorted_tuples(stats_df, "doc_id", *COUNT_COLUMNS)
    ] == [compute_reference_counts(text) for text in texts]
    assert "Python" not in get_physical_plan(stats_df)


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(0.5, 2),
        chi_square_quantile(0.975, 5),
    ] == pytest.approx([1.386294, 12.832502])


def test_robust_models_tolerate_one_third_outliers_per_group(spark):
    rng = np.random.default_rng(0)
    true_params = {1: ([0, 0], [[1, 0.8], [0.8, 1]]), 2: ([50, -5], [[4, -1], [-1, 1]])}
    rows = [(3, [1.0, 1.0])]
    for group, (mean, covariance) in true_params.items():
        points = [
            *rng.multivariate_normal(mean, covariance, 2000),
            *rng.normal(mean, 1, (1000, 2)) + [14, -12],
        ]
        rows += [(group, point.tolist()) for point in points]
    models_df = fit_robust_models(
        stored(make_dataframe(spark, "group long, x array<double>", rows)),
        floors=[0.01, 0.01],
    )

    models_by_group = {row["group"]: row["model"] for row in collect_dicts(models_df)}
    assert models_by_group[3]["mean"] == [1, 1] and models_by_group[3][
        "precision"
    ] == pytest.approx([1e4, 0, 0, 1e4])
    for group, (mean, covariance) in true_params.items():
        estimated_covariance = np.linalg.inv(
            np.reshape(models_by_group[group]["precision"], (2, 2))
        )
        assert models_by_group[group]["mean"] == pytest.approx(mean, abs=0.15)
        assert estimated_covariance == pytest.approx(np.array(covariance), rel=0.15)
        assert models_by_group[group]["log_det"] == pytest.approx(
            np.log(np.linalg.det(estimated_covariance))
        )


def test_quality_is_evaluated_per_language_and_source(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 120).replace(" ", " | ")

    valid_rows = [(seed, generate_text(seed, 60 + 5 * seed)) for seed in range(40)]
    valid_rows += [
        (seed, generate_table_text(seed), "aa", "tables") for seed in range(100, 140)
    ]
    valid_rows += [
        (200, generate_text(200, 20_000)),
        (201, generate_text(201, 99), "aa", "rare"),
    ]
    valid_rows += [(None, generate_text(202, 99), None, None), valid_rows[0]]
    # Duplicates of one table make up most of the web source, but must still be flagged as outliers.
    outlier_rows = [(doc_id, generate_table_text(0)) for doc_id in range(300, 400)] + [
        (400, generate_text(400, 99).upper())
    ]
    valid_rows += [
        (seed, generate_text(seed, 99), "aa", "books") for seed in range(600, 640)
    ]
    base_failed_rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (510, generate_text(1, 19)),
        (511, f"{generate_text(1, 20)} {generate_text(2, 50)} {generate_text(1, 20)}"),
    ]

    result_df = evaluate_quality(
        with_clashing_columns(
            documents(spark, valid_rows + outlier_rows + base_failed_rows)
        )
    )
    cases = (
        (valid_rows, (False, True)),
        (outlier_rows, (False, False)),
        (base_failed_rows, (True, False)),
    )
    expected = Counter((row[0], *flags) for rows, flags in cases for row in rows)
    assert (
        Counter(collect_sorted_tuples(result_df, "doc_id", "base_failed", "kept"))
        == expected
    )


def test_quality_query_matches_reference_counts_and_separates_good_from_bad_documents(
    spark, sample
):
    texts = collect_sorted_tuples(
        queries.read_table(spark, sample, "documents"), "doc_id", "text"
    )
    labels = dict(
        collect_sorted_tuples(
            queries.read_table(spark, sample, "labels"), "doc_id", "quality"
        )
    )
    verdicts = queries.quality_verdicts(spark, sample).toArrow()
    assert collect_sorted_tuples(verdicts, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in texts
    ]
    base_passed_rows = [
        row for row in collect_dicts(verdicts) if not row["base_failed"]
    ]
    bad_keep_rate, good_keep_rate = (
        np.mean(
            [
                row["kept"]
                for row in base_passed_rows
                if labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert good_keep_rate > 0.98 and bad_keep_rate < 0.1
