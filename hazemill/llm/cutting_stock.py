"""Solves the cutting-stock problem on a histogram by column generation (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each length share one sequence. The linear program (LP) chooses how
often to use each pattern so that all pieces fit in the fewest sequences. Its dual values price the lengths,
and a knapsack subproblem finds patterns with negative reduced cost. The running time depends only on
the number of distinct lengths, not on the number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The solver stops within this relative gap of a lower bound, or after _MAX_PRICINGS pricing rounds.
_GAP = 1e-4
_MAX_PRICINGS = 60
_DAMPING = 1.05
_PATTERNS_PER_PRICING = 128
_EPSILON = 1e-7


def solve_cutting_stock(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns and integer usage counts that exactly meet ``demand``. ``lengths`` must be ascending.

    The LP solution is rounded down, then up where enough demand remains. The few remaining pieces
    are packed greedily, longest first.
    """
    if not len(lengths):
        return []
    patterns, usage = solve_relaxation(lengths, demand, capacity)
    remaining, plan = demand.copy(), []

    def add_pattern(pattern: np.ndarray, max_count: float) -> None:
        if (
            count := int(
                min(max_count, *remaining[pattern > 0] // pattern[pattern > 0])
            )
        ) > 0:
            plan.append((pattern, count))
            remaining[:] -= count * pattern

    floored_usage = np.floor(usage + _EPSILON)
    for pattern, count in zip(patterns, floored_usage):
        add_pattern(pattern, count)
    for index in np.argsort(floored_usage - usage, kind="stable"):
        if usage[index] - floored_usage[index] >= 0.5:
            add_pattern(patterns[index], 1)
    while remaining.any():
        add_pattern(_build_greedy_pattern(lengths, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex. Return one pattern per length (rows) and their fractional usage."""
    # Perturb the demand so that the simplex method does not stall on degenerate pivots.
    demand = demand + np.random.default_rng(0).uniform(0, 1e-4, len(lengths))
    patterns, inverse = _build_initial_basis(lengths, demand, capacity)
    usage = np.maximum(inverse @ demand, 0)
    prices = inverse.sum(axis=0)
    lower_bound = demand @ (lengths / capacity)

    for _ in range(_MAX_PRICINGS):
        # Early dual prices of short pieces overshoot heavily. Filling patterns at damped prices converges faster.
        damped_prices = np.minimum(prices, _DAMPING * lengths / capacity) - _EPSILON
        best_patterns = list(_generate_patterns(lengths, prices, prices, capacity))
        candidates = [
            *_generate_patterns(lengths, prices, damped_prices, capacity),
            *best_patterns,
        ]
        lower_bound = max(lower_bound, demand @ prices / (best_patterns[0] @ prices))
        if demand @ prices <= lower_bound * (1 + _GAP):
            break
        for pattern in candidates:
            if (gain := pattern @ prices - 1) <= _EPSILON:
                continue
            direction = inverse[:, pattern > 0] @ pattern[pattern > 0]
            eligible_rows = np.flatnonzero(direction > _EPSILON)
            leaving = eligible_rows[
                np.argmin(usage[eligible_rows] / direction[eligible_rows])
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = usage[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            usage = np.maximum(usage - step * direction, 0)
            inverse[leaving], usage[leaving], patterns[leaving] = (
                pivot_row,
                step,
                pattern,
            )
            prices = prices - gain * pivot_row
    return patterns, usage


def _build_initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a greedy basis and its inverse. Each pattern exhausts one length's demand, so the basis is triangular."""
    remaining = demand.copy()
    patterns = np.zeros((len(lengths),) * 2, np.int64)
    inverse = np.zeros((len(lengths),) * 2)
    for pattern, row in zip(patterns, inverse):
        pattern[:] = _build_greedy_pattern(
            lengths, np.ceil(remaining).astype(np.int64), capacity
        )
        used = np.flatnonzero(pattern)
        pivot = used[np.argmin(remaining[used] / pattern[used])]
        remaining[used] = np.maximum(
            remaining[used] - remaining[pivot] / pattern[pivot] * pattern[used],
            _EPSILON**2,
        )
        remaining[pivot] = 0

        nonzero_rows = np.flatnonzero(patterns[:, pivot])
        row[:] = -patterns[nonzero_rows, pivot] @ inverse[nonzero_rows] / pattern[pivot]
        row[pivot] = 1 / pattern[pivot]
    return patterns, inverse


def _generate_patterns(
    lengths: np.ndarray, seed_prices: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield patterns seeded with one piece at ``seed_prices`` and filled by one unbounded knapsack at ``prices``."""
    best_value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for piece, length in enumerate(lengths.tolist()):
        # Skip dominated pieces: shorter ones give at least the same value in the same space.
        if prices[piece] <= best_value[length]:
            continue
        copies = 1
        while (size := copies * length) <= capacity:
            candidate_value = best_value[:-size] + copies * prices[piece]
            last_piece[size:][candidate_value > best_value[size:]] = piece
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])
            copies *= 2

    for piece in np.argsort(
        -seed_prices - best_value[capacity - lengths], kind="stable"
    )[:_PATTERNS_PER_PRICING]:
        pattern = np.zeros(len(lengths), np.int64)
        free_space = capacity
        while piece >= 0:
            pattern[piece] += 1
            free_space -= lengths[piece]
            piece = last_piece[free_space]
        yield pattern


def _build_greedy_pattern(
    lengths: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    free_space = capacity
    while len(
        candidates := np.flatnonzero((remaining > pattern) & (lengths <= free_space))
    ):
        piece = candidates[-1]
        pattern[piece] = min(remaining[piece], free_space // lengths[piece])
        free_space -= pattern[piece] * lengths[piece]
    return pattern
