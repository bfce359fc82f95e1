"""Plan sequence packing using only a length histogram (based on Krell, Kosec, Perez and Fitzgibbon, 2021).

A *pattern* is a combination of up to three lengths that fills a sequence exactly. Non-negative least squares finds
the pattern counts that best reproduce the histogram. The counts are rounded down, and the remaining pieces are
packed with best-fit decreasing. The cost depends on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

# The number of patterns is roughly capacity**2 / 12.
MAX_CAPACITY = 8192

_STEPS_PER_FIT = 100
_PRUNING_FACTOR = 3


class Slots(NamedTuple):
    """Slots for ``count`` pieces of one length, with ``per_sequence`` adjacent slots in each consecutive sequence."""

    length: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(histogram: np.ndarray) -> list[Slots]:
    """Allocate slots for exactly ``histogram[n]`` pieces of each length ``n``. The last index is the capacity."""
    patterns, pattern_counts = fit_pattern_counts(
        enumerate_packing_patterns(histogram), histogram
    )
    remaining = histogram.tolist()
    plan = []
    next_sequence = 0
    for pattern_index in np.argsort(-pattern_counts, kind="stable"):
        lengths = [length for length in patterns[pattern_index].tolist() if length]
        count = min(
            int(pattern_counts[pattern_index] + 1e-6),
            *(remaining[length] // lengths.count(length) for length in lengths),
        )
        if count:
            for slot_index, length in enumerate(lengths):
                plan.append(
                    Slots(length, count, next_sequence, 1, sum(lengths[:slot_index]))
                )
                remaining[length] -= count
            next_sequence += count
    return plan + _best_fit_decreasing(remaining, next_sequence)


def enumerate_packing_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of the observed lengths, one per row, each in descending order and zero-padded."""
    capacity = len(histogram) - 1
    is_usable = histogram > 0
    is_usable[0] = True
    patterns = [np.zeros((0, 3), np.int32)]
    for longest in np.flatnonzero(is_usable):
        remainder = capacity - longest
        middle = np.arange((remainder + 1) // 2, min(longest, remainder) + 1)
        middle = middle[is_usable[middle] & is_usable[remainder - middle]]
        patterns.append(
            np.column_stack(
                [np.full(len(middle), longest), middle, remainder - middle]
            ).astype(np.int32)
        )
    return np.vstack(patterns)


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a small subset of the patterns and their non-negative counts that best fit the histogram.

    Many solutions fit equally well. Gradient descent finds a dense one whose tiny counts would all round down to
    zero. To get a sparse solution, the patterns are repeatedly subsampled with probability proportional to their
    counts (priority sampling) and refitted, until only a few remain per length.
    """
    rng = np.random.default_rng(0)
    max_patterns = _PRUNING_FACTOR * np.count_nonzero(histogram)
    counts = _least_squares(patterns, histogram, np.zeros(len(patterns)))
    while (num_active := np.count_nonzero(counts)) > max_patterns:
        priorities = counts / (1 - rng.random(len(counts)))
        ranking = np.argsort(-priorities)
        sample_size = max(num_active // _PRUNING_FACTOR, max_patterns)
        patterns = patterns[ranking[:sample_size]]
        initial_counts = np.maximum(
            counts[ranking[:sample_size]], priorities[ranking[sample_size]]
        )
        counts = _least_squares(patterns, histogram, initial_counts)
    return patterns[counts > 0], counts[counts > 0]


def _least_squares(
    patterns: np.ndarray, histogram: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit non-negative counts by accelerated projected gradient descent.

    Each length's error is weighted by the inverse of its number of occurrences in the patterns.
    """
    slot_lengths = np.ascontiguousarray(patterns.T, np.intp)
    step_sizes = 1 / (
        len(slot_lengths)
        * np.maximum(np.bincount(slot_lengths.ravel(), minlength=len(histogram)), 1)
    )
    step_sizes[0] = 0
    lookahead = counts
    for step in range(_STEPS_PER_FIT):
        residuals = (
            sum(
                np.bincount(lengths, lookahead, len(histogram))
                for lengths in slot_lengths
            )
            - histogram
        ) * step_sizes
        previous_counts = counts
        counts = np.maximum(
            lookahead - sum(residuals[lengths] for lengths in slot_lengths), 0
        )
        lookahead = counts + step / (step + 3) * (counts - previous_counts)
    return counts


def _best_fit_decreasing(histogram: list[int], next_sequence: int) -> list[Slots]:
    """Pack pieces with best-fit decreasing, processing runs of identically filled sequences together."""
    capacity, plan = len(histogram) - 1, []
    # Each run is (free space, first sequence, sequence count). The initial empty run can hold every piece.
    runs = [(capacity, next_sequence, sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, first_sequence, num_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    per_sequence * num_filled,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= per_sequence * num_filled
            insort(
                runs, (free_space - per_sequence * length, first_sequence, num_filled)
            )
            if num_filled < num_sequences:
                insort(
                    runs,
                    (
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
    return plan
