"""Tests for the quality classifier: components, edge cases and held-out accuracy. Texts and labels are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from hazemill.llm import queries
from hazemill.llm.quality_classifier import FourierMap, fit_isotonic, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_dataframe, collect_dicts, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 0.5])
    ((_, features),) = FourierMap.drawn(scales, features=20_000, bandwidth=2, seed=0)(
        pa.array(points.tolist())
    )
    kernel = np.exp(
        -(((points[:, None] - points) / scales) ** 2).sum(axis=2) / (2 * 2**2)
    )
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_violators_by_weight():
    positions, values = fit_isotonic(
        np.arange(5.0), np.array([0, 3, 0, 1, 2.0]), np.array([1, 3, 1, 2, 2.0])
    )
    assert positions == pytest.approx([0, 11 / 6, 4]) and values == pytest.approx(
        [0, 4 / 6, 1]
    )


def test_learns_nonlinear_boundary_and_scores_edge_cases(spark):
    lengths = [8, 80, 800] * 40
    rows = [
        (seed, generate_text(seed, length + seed % 5))
        for seed, length in enumerate(lengths)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, generate_text(1, 30_000), None, None),
        rows[1],
    ]
    labels = [(seed, int(length == 80)) for seed, length in enumerate(lengths[:90])]
    labels += [labels[1], (None, 1), (200, None), (999, 1)]
    scores = collect_sorted_tuples(
        score_quality(
            with_clashing_columns(documents(spark, rows + edge_case_rows)),
            make_dataframe(spark, LABEL_SCHEMA, labels),
        )
    )

    assert len(scores) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert [scores_by_id[seed] >= 0.7 for seed in range(90, 120)] == [
        length == 80 for length in lengths[90:]
    ]
    assert scores_by_id[200] == pytest.approx(scores_by_id[201])


def test_handles_empty_inputs_and_single_label(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    assert (
        collect_sorted_tuples(
            score_quality(
                documents(spark, []), make_dataframe(spark, LABEL_SCHEMA, [(1, 1)])
            )
        )
        == []
    )
    assert collect_sorted_tuples(
        score_quality(docs_df, make_dataframe(spark, LABEL_SCHEMA, []))
    ) == [(1, 0.5), (2, 0.5)]
    assert collect_sorted_tuples(
        score_quality(docs_df, make_dataframe(spark, LABEL_SCHEMA, [(1, 1)]))
    ) == [(1, 1), (2, 1)]


def test_held_out_scores_are_accurate_and_calibrated(spark, sample):
    labels = dict(
        collect_sorted_tuples(
            queries.read_table(spark, sample, "labels").dropna(subset="quality"),
            "doc_id",
            "quality",
        )
    )
    scored_rows = collect_dicts(queries.quality_scores(spark, sample))
    held_out = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    y_true, y_score, y_pred = np.array(
        [(labels[row["doc_id"]], row["score"], row["predicted"]) for row in held_out]
    ).T
    assert np.mean(y_pred[y_true == 1]) > 0.95 and np.mean(y_pred[y_true == 0]) < 0.15
    assert np.mean((y_score - y_true) ** 2) < 0.25 * np.var(y_true)
