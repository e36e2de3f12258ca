"""Plan which piece lengths to pack into the same sequence, using only the length histogram.

Implements non-negative least squares histogram packing (Krell et al., 2021). Time and memory
depend on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_PRICING_ROUNDS = 12
_DESCENT_STEPS = 250


class Pattern(NamedTuple):
    """A layout shared by `repeats` sequences. `runs` lists its pieces as (length, copies) pairs."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> tuple[list[Pattern], list[Pattern]]:
    """Return the fitted and residual patterns, which together cover every piece exactly once.

    `histogram[n]` is the number of pieces of length n, from 0 (always empty) up to the capacity.
    """
    candidates = enumerate_full_patterns(histogram)
    repeats = fit_repeats(candidates, histogram)
    remaining = histogram.copy()
    fitted = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        runs = Counter(length for length in candidates[:, index].tolist() if length)
        max_repeats = min(
            int(remaining[length]) // copies for length, copies in runs.items()
        )
        if count := min(round(repeats[index]), max_repeats):
            fitted.append(Pattern(tuple(runs.items()), count))
            for length, copies in runs.items():
                remaining[length] -= count * copies
    return fitted, best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return one column per combination of up to three observed lengths that sums to the capacity.

    Each column is sorted in descending order, and 0 marks an empty slot.
    """
    capacity = len(histogram) - 1
    usable = histogram > 0
    usable[0] = True
    lengths = np.flatnonzero(usable).astype(np.int32)
    columns = []
    for first in lengths:
        third = capacity - first - lengths
        fits = (
            (lengths <= first)
            & (third >= 0)
            & (third <= lengths)
            & usable[third.clip(0)]
        )
        columns.append(
            np.stack([np.full_like(lengths, first), lengths, third])[:, fits]
        )
    return np.concatenate(columns, axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the squared error in piece counts per length.

    Each squared residual is weighted by its length, since leftover short pieces are easy to place.
    Each round adds the patterns with the steepest descent to the active set and solves over that
    set only. This keeps the solution sparse, so little of it is lost to rounding.
    """
    weights = np.linspace(0, 1, len(histogram))
    repeats = np.zeros(patterns.shape[1])
    for _ in range(_PRICING_ROUNDS):
        active = np.flatnonzero(repeats)
        residual = histogram - _count_used_pieces(
            patterns[:, active], repeats[active], len(histogram)
        )
        gain = (weights * residual)[patterns].sum(axis=0)
        entering = _best_per_length(patterns, gain, len(histogram))
        if not len(entering):
            break
        active = np.union1d(active, entering)
        repeats[active] = _projected_gradient_descent(
            patterns[:, active], repeats[active], histogram, weights
        )
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Pack by best-fit decreasing, placing same-length pieces into identical sequences in bulk."""
    capacity = len(histogram) - 1
    bins = [(capacity, Pattern((), int(histogram.sum())))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, (runs, repeats) = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining)
            filled = min(repeats, remaining // copies)
            insort(
                bins,
                (
                    free_space - length * copies,
                    Pattern((*runs, (length, copies)), filled),
                ),
            )
            if filled < repeats:
                insort(bins, (free_space, Pattern(runs, repeats - filled)))
            remaining -= filled * copies
    return [pattern for _, pattern in bins if pattern.runs]


def _count_used_pieces(
    patterns: np.ndarray, repeats: np.ndarray, n_lengths: int
) -> np.ndarray:
    return sum(
        np.bincount(slot_lengths, repeats, n_lengths) for slot_lengths in patterns
    )


def _best_per_length(
    patterns: np.ndarray, gain: np.ndarray, n_lengths: int
) -> np.ndarray:
    """For each length, select one pattern that contains it and has a high positive gain."""
    candidates = np.flatnonzero(gain > 1e-3)
    # Without jitter, every length would be paired with the same few other lengths.
    scores = gain[candidates] * np.random.default_rng(0).uniform(
        0.5, 1, len(candidates)
    )
    best_scores = np.zeros(n_lengths)
    is_selected = np.zeros(len(candidates), bool)
    for slot_lengths in patterns[:, candidates]:
        np.maximum.at(best_scores, slot_lengths, scores)
    for slot_lengths in patterns[:, candidates]:
        is_selected |= best_scores[slot_lengths] == scores
    return candidates[is_selected]


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, scaling steps by the Hessian's row sums."""
    patterns = patterns.astype(np.intp)
    n_lengths = len(histogram)
    curvature = (
        weights * _count_used_pieces(patterns, np.ones(len(repeats)), n_lengths)
    )[patterns].sum(axis=0)
    lookahead = repeats
    for step in range(_DESCENT_STEPS):
        residual = histogram - _count_used_pieces(patterns, lookahead, n_lengths)
        updated = np.maximum(
            lookahead + (weights * residual)[patterns].sum(axis=0) / curvature, 0
        )
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats
