"""Scores document quality with kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a linear model whose
normal equations are sums over rows: each partition computes partial sums, and only the total is collected.
Aggregating the sums by fold gives out-of-fold scores at no extra cost, and isotonic regression on those
scores maps each one to the fraction of high-quality documents that have it. All labelled rows are used.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, stddev_pop, xxhash64

from hazemill.llm.arrays import make_text_udf
from hazemill.llm.frames import stored
from hazemill.operators.groups import skew_join

# The fraction of bytes in each class is a statistic: uppercase, digits, punctuation, "!" and "?", symbols.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>=~^_@+\\/{}[]",
)
_CHAR_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _CHAR_CLASSES] for byte in range(256)], float
)
_NUM_STATISTICS = 5 + len(_CHAR_CLASSES)
_NUM_FOLDS = 3
_ROWS_PER_BATCH = 4096
_ROWS_PER_PARTITION = 50_000
# Lower bound on the standard deviation used for scaling, for statistics that are nearly constant.
_MIN_STDDEV = 0.02
# Number of calibration bins per unit of score, over the range -1 to 2.
_SCORE_STEPS = 500


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features approximating a Gaussian kernel on standardised statistics, plus an intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(
        cls, stddevs: np.ndarray, features: int, bandwidth: float, seed: int
    ) -> FourierMap:
        """Sample a random feature map. The kernel ``bandwidth`` is in units of ``stddevs``, one per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(stddevs), features)) / (
            bandwidth * stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, features))

    def __call__(self, statistics: pa.ListArray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and feature matrix for each batch of at most ``_ROWS_PER_BATCH`` rows."""
        points = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        for start in range(0, len(points), _ROWS_PER_BATCH):
            chunk = slice(start, start + _ROWS_PER_BATCH)
            features = math.sqrt(2 / len(self.phases)) * np.cos(
                points[chunk] @ self.frequencies + self.phases
            )
            yield chunk, np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, with a monotonic calibration curve from scores to probabilities."""

    features: FourierMap
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability, from 0 to 1, that a text with these ``document_statistics`` is labelled 1."""

        def predict_proba(rows: pa.Array) -> pa.Array:
            raw_scores = np.concatenate(
                [features @ self.weights for _, features in self.features(rows)]
            )
            return pa.array(np.interp(raw_scores, self.scores, self.probabilities))

        return arrow_udf(predict_proba, "double")(statistics)


def score_quality(docs: DataFrame, labels: DataFrame, **fit_kwargs: float) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and return ``doc_id`` and ``score`` per row of ``docs``.

    A score depends only on the full text; null text is treated as empty, and other columns are ignored.
    Null or unmatched labels are ignored, and multiple labels for one id are averaged. With no labels, every
    score is 0.5. Duplicate rows are each scored. ``fit_kwargs`` are passed to ``fit_quality_model``.
    """
    stats_df = stored(
        docs.select("doc_id", document_statistics(col("text")).alias("statistics"))
    )
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    model = fit_quality_model(skew_join(stats_df, doc_labels, ["doc_id"]), **fit_kwargs)
    return stats_df.select("doc_id", model.score(col("statistics")).alias("score"))


def document_statistics(text: Column) -> Column:
    """Return an array of text statistics: length, word and line lengths, repetition and character class ratios."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_statistics(text) for text in texts.to_pylist()],
            pa.list_(pa.float64()),
        )

    return make_text_udf(compute_batch, "array<double>")(text)


def fit_quality_model(
    examples: DataFrame,
    features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on rows of ``statistics`` and a ``label`` from 0 to 1. ``bandwidth`` is in standard deviations."""
    # Hash duplicates into the same fold to prevent data leakage during calibration.
    fold = pmod(xxhash64("statistics"), lit(_NUM_FOLDS)).alias("fold")
    examples = stored(examples.select("statistics", col("label").cast("double"), fold))
    stddev_exprs = [
        F.round(stddev_pop(col("statistics")[i]), 6) for i in range(_NUM_STATISTICS)
    ]
    count, *stddevs = examples.agg(F.count("*"), *stddev_exprs).first()
    fourier = FourierMap.drawn(
        np.array([max(s or 0, _MIN_STDDEV) for s in stddevs]), features, bandwidth, seed
    )
    if not count:
        return QualityModel(
            fourier, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5)
        )

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        # Avoid ``np.linalg.solve``: OpenBLAS's threaded LU can deadlock after a fork, and PySpark forks.
        eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
        return eigenvectors @ (
            eigenvectors.T @ equations[:, -1] / (eigenvalues + ridge)
        )

    fold_sums = _build_normal_equations(
        examples.coalesce(1 + count // _ROWS_PER_PARTITION), fourier
    )
    total = fold_sums.sum(axis=0)
    curve = _fit_calibration(
        examples,
        fourier,
        np.array([solve_ridge(total - held_out) for held_out in fold_sums]),
    )
    return QualityModel(fourier, solve_ridge(total), *curve)


def fit_isotonic(
    positions: np.ndarray, sums: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) and return each block's mean position and mean value, both increasing."""
    blocks: list[np.ndarray] = []
    for block in np.column_stack([positions * weights, sums, weights]):
        while blocks and blocks[-1][1] * block[2] >= block[1] * blocks[-1][2]:
            block = block + blocks.pop()
        blocks.append(block)
    position_sums, value_sums, block_weights = np.transpose(blocks)
    return position_sums / block_weights, value_sums / block_weights


def _compute_statistics(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CHAR_CLASS_MATRIX
    )
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / max(len(words), 1)),
        math.log1p(len(words) / max(len(lines), 1)),
        len(set(words)) / max(len(words), 1),
        len(set(lines)) / max(len(lines), 1),
        *np.sqrt(class_counts / max(len(text), 1)).tolist(),
    ]


def _build_normal_equations(examples: DataFrame, fourier: FourierMap) -> np.ndarray:
    """Return each fold's Gram matrix ``X.T @ X``, with ``X.T @ y`` appended as the last column."""
    dim = len(fourier.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_FOLDS, dim, dim + 1))
        for batch in batches:
            for chunk, features in fourier(batch["statistics"]):
                rows = np.column_stack([features, batch["label"][chunk]])
                for fold in range(_NUM_FOLDS):
                    fold_rows = rows[batch["fold"][chunk].to_numpy() == fold]
                    sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "entry long, value double")
    totals = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("entry")["value"].to_numpy().reshape(_NUM_FOLDS, dim, dim + 1)


def _fit_calibration(
    examples: DataFrame, fourier: FourierMap, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve on out-of-fold scores. ``weights[k]`` was trained without fold ``k``."""

    @arrow_udf("long")
    def bin_scores(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = [
            (features * weights[fold[chunk].to_numpy()]).sum(axis=1)
            for chunk, features in fourier(statistics)
        ]
        return pa.array(
            np.rint(np.clip(np.concatenate(scores), -1, 2) * _SCORE_STEPS).astype(
                np.int64
            )
        )

    bins = examples.groupBy(bin_scores("statistics", "fold")).agg(
        F.sum("label"), F.count("*")
    )
    bin_ids, label_sums, counts = np.array(sorted(bins.collect()), float).T
    scores, probabilities = fit_isotonic(bin_ids / _SCORE_STEPS, label_sums, counts)
    return scores, np.clip(probabilities, 0, 1)
