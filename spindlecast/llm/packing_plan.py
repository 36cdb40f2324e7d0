"""Compute bin-packing patterns and their repeat counts from a histogram of chunk sizes.

Runtime depends on the window size, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of chunk sizes that share a window, and the number of windows that use it."""

    sizes: tuple[int, ...]
    repeats: int


def plan_windows(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that use every chunk exactly once. `histogram[s]` counts chunks of size s, up to a full window."""
    patterns, residual = solve_packing_patterns(histogram)
    return patterns + pack_greedily(residual)


def count_windows(patterns: Sequence[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in patterns)


def find_underfilled_chunks(
    patterns: Sequence[PackingPattern], capacity: int, max_padding: float
) -> np.ndarray:
    """Count chunks by size in windows that exceed `max_padding`. Return zeros if the overall plan is within it."""
    underfilled = np.zeros(capacity + 1, np.int64)
    total_size = sum(sum(sizes) * repeats for sizes, repeats in patterns)
    min_fill = (1 - max_padding) * capacity
    if (count_windows(patterns) - 1) * min_fill >= total_size:
        for sizes, repeats in patterns:
            if sum(sizes) < min_fill:
                np.add.at(underfilled, list(sizes), repeats)
    return underfilled


def solve_packing_patterns(
    histogram: np.ndarray,
) -> tuple[list[PackingPattern], np.ndarray]:
    """Return exact-fit patterns with rounded least-squares repeat counts, and the histogram of remaining chunks."""
    combinations = enumerate_exact_fits(len(histogram) - 1)
    combinations = combinations[
        ((histogram[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    solution = nonnegative_least_squares(combinations, histogram)
    patterns, residual = [], histogram.copy()
    for idx in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        sizes = tuple(int(size) for size in combinations[idx] if size)
        max_repeats = min(
            residual[size] // needed for size, needed in Counter(sizes).items()
        )
        if repeats := int(min(round(solution[idx]), max_repeats)):
            patterns.append(PackingPattern(sizes, repeats))
            np.subtract.at(residual, list(sizes), repeats)
    return patterns, residual


def enumerate_exact_fits(capacity: int) -> np.ndarray:
    """List all ways to fill a window exactly with up to three chunks, as rows of descending sizes padded with 0."""
    smallest, middle = np.triu_indices(capacity // 2 + 1)
    combinations = np.column_stack([capacity - middle - smallest, middle, smallest])
    return combinations[combinations[:, 0] >= middle]


def nonnegative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative repeat counts of `combinations` that best approximate the histogram.

    Uses the Lawson-Hanson active-set method. It selects at most as many combinations as there are sizes, which keeps
    their counts large enough not to round to zero.
    """
    target = np.concatenate([[0.0], histogram[1:]])
    rhs = target[combinations].sum(axis=1)
    active = np.empty(0, np.int64)
    counts = np.empty(0)
    gram_inv = np.empty((0, 0))

    def count_chunks_by_size(indices: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        n_chunks = np.bincount(
            combinations[indices].ravel(),
            np.repeat(repeats, combinations.shape[1]),
            len(target),
        )
        return np.concatenate([[0.0], n_chunks[1:]])

    for _ in range(10 * len(target)):
        gradient = (target - count_chunks_by_size(active, counts))[combinations].sum(
            axis=1
        )
        gradient[active] = 0
        if gradient.max(initial=0) <= 1e-7 * target.max():
            break
        entering = gradient.argmax(keepdims=True)
        column = count_chunks_by_size(entering, np.ones(1))
        gram_column = column[combinations[active]].sum(axis=1)
        # Maintain the inverse Gram matrix of the active combinations with rank-one updates.
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ direction[:-1]
        if schur_complement < 1e-9:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering)
        counts = np.append(counts, 0)
        while ((solution := gram_inv @ rhs[active]) < 0).any():
            step_sizes = np.divide(
                counts,
                counts - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            leaving = step_sizes.argmin()
            keep_mask = np.arange(len(active)) != leaving
            active = active[keep_mask]
            counts = (counts + step_sizes[leaving] * (solution - counts))[keep_mask]
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = gram_inv[keep_mask][:, keep_mask]
        counts = solution
    return np.bincount(active, counts, len(combinations))


def pack_greedily(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack chunks using best-fit decreasing, updating identical windows in bulk."""
    capacity = len(histogram) - 1
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity)] + [
        [PackingPattern((), int(histogram.sum()))]
    ]
    for size in range(capacity, 0, -1):
        n_remaining = int(histogram[size])
        while n_remaining:
            free_space = next(
                free_space
                for free_space in range(size, capacity + 1)
                if by_free_space[free_space]
            )
            sizes, repeats = by_free_space[free_space].pop()
            per_window = min(free_space // size, n_remaining)
            n_filled = min(repeats, n_remaining // per_window)
            by_free_space[free_space - per_window * size].append(
                PackingPattern(sizes + (size,) * per_window, n_filled)
            )
            if n_filled < repeats:
                by_free_space[free_space].append(
                    PackingPattern(sizes, repeats - n_filled)
                )
            n_remaining -= n_filled * per_window
    return [pattern for patterns in by_free_space[:capacity] for pattern in patterns]
