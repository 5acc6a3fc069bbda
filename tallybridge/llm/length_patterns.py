"""Sequence packing plans computed from the length histogram alone.

This follows the non-negative least-squares histogram packing of Krell et al. (2021). Runtime and
plan size are bounded by the sequence capacity, regardless of the number of documents.
"""

import bisect
from collections import defaultdict

import numpy as np

from tallybridge.llm.batches import positions_in_group

# A capacity c has about c * c / 12 patterns of up to three lengths: 5.6 million at this limit.
MAX_CAPACITY = 8_192

# Convergence tolerance: minimum improvement per step, relative to the loss of an empty packing.
_MIN_GAIN = 5e-6

# The contents of one sequence as (length, piece count) pairs.
Recipe = tuple[tuple[int, int], ...]


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate all combinations of one to three observed lengths that fill a sequence exactly.

    ``histogram`` counts the lengths from 0 to the capacity. The result has three rows, for the
    longest, middle and shortest length of each pattern; 0 marks an unused slot.
    """
    capacity = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    patterns = [np.zeros((3, 0), np.int16)]
    for longest in np.flatnonzero(histogram)[::-1]:
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        middle = middle[is_available[middle] & is_available[remaining - middle]]
        patterns.append(
            np.array(
                [np.full_like(middle, longest), middle, remaining - middle], np.int16
            )
        )
    return np.hstack(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    Multiplicative updates reduce the loss at every step and keep counts non-negative. Errors are
    weighted more heavily for long pieces, which are hard to place later, and for rare lengths.
    """
    weights = np.arange(len(histogram)) ** 2 / histogram.clip(1)

    def weighted_pattern_sums(piece_counts: np.ndarray) -> np.ndarray:
        weighted = (weights * piece_counts).astype(np.float32)
        return sum(weighted.take(lengths) for lengths in patterns)

    target = weighted_pattern_sums(histogram)
    repeats = np.ones(patterns.shape[1])
    for lengths in patterns:
        repeats *= histogram.clip(1).take(lengths)
    used = count_used_pieces(patterns, repeats, len(histogram))
    loss = np.inf
    while True:
        repeats *= target / weighted_pattern_sums(used)
        used = count_used_pieces(patterns, repeats, len(histogram))
        loss, prev_loss = weights @ (used - histogram) ** 2, loss
        if prev_loss - loss <= _MIN_GAIN * (weights * histogram) @ histogram:
            return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Round repeat counts to integers without exceeding the available pieces.

    Most fitted counts are small fractions, so the rounding error carries over to the next pattern.
    """
    counts = np.zeros(len(repeats), np.int64)
    remaining = histogram.tolist()
    rounded = np.diff(np.floor(repeats.cumsum() + 0.5), prepend=0).astype(np.int64)
    for index in np.flatnonzero(rounded):
        lengths = [length for length in patterns[:, index].tolist() if length]
        count = min(
            rounded[index].item(), *(remaining[n] // lengths.count(n) for n in lengths)
        )
        for length in lengths:
            remaining[length] -= count
        counts[index] = count
    return counts


def count_used_pieces(
    patterns: np.ndarray, repeats: np.ndarray, n_lengths: int
) -> np.ndarray:
    """Return the length histogram of the pieces used by the repeated patterns."""
    used = sum(np.bincount(lengths, repeats, n_lengths) for lengths in patterns)
    used[0] = 0
    return used


def best_fit_decreasing(histogram: np.ndarray) -> list[tuple[Recipe, int]]:
    """Run best-fit decreasing on batches of identical sequences; return (recipe, count) pairs."""
    capacity = len(histogram) - 1
    bins_by_free_space: dict[int, list[tuple[Recipe, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(free_space: int, recipe: Recipe, count: int) -> None:
        if count:
            bisect.insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((recipe, count))

    add_bins(capacity, (), int(histogram.sum()))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces.pop(bisect.bisect_left(free_spaces, length))
            recipe, count = bins_by_free_space[free_space].pop()
            per_bin = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_bin)
            add_bins(
                free_space - per_bin * length, (*recipe, (length, per_bin)), n_filled
            )
            add_bins(free_space, recipe, count - n_filled)
            remaining -= per_bin * n_filled
    return [
        batch
        for batches in bins_by_free_space.values()
        for batch in batches
        if batch[0]
    ]


def plan_runs(histogram: np.ndarray) -> dict[str, np.ndarray]:
    """Build a columnar packing plan of *runs*, each of which places pieces of one ``length``.

    A run assigns ``n_pieces`` pieces, starting at ``first_rank`` within that length, to sequences
    starting at ``first_sequence``. Every sequence gets ``each`` contiguous pieces at ``offset``.
    """
    patterns, repeats, residuals = _fit_patterns_and_residuals(histogram)

    def concat(fitted: np.ndarray, residual: list[int]) -> np.ndarray:
        return np.concatenate([fitted, np.array(residual, np.int64)], dtype=np.int64)

    fitted_lengths = patterns.T[patterns.T > 0]
    n_runs = concat(
        np.count_nonzero(patterns, axis=0), [len(recipe) for recipe, _ in residuals]
    )
    n_sequences = concat(repeats, [count for _, count in residuals])
    length = concat(fitted_lengths, [n for recipe, _ in residuals for n, _ in recipe])
    per_sequence = concat(
        np.ones_like(fitted_lengths), [k for recipe, _ in residuals for _, k in recipe]
    )

    token_offsets = (length * per_sequence).cumsum() - length * per_sequence
    n_pieces = per_sequence * np.repeat(n_sequences, n_runs)
    length_order = length.argsort(stable=True)
    piece_offsets = np.empty_like(n_pieces)
    piece_offsets[length_order] = (
        n_pieces[length_order].cumsum() - n_pieces[length_order]
    )
    return {
        "length": length,
        "first_rank": piece_offsets - (histogram.cumsum() - histogram)[length],
        "n_pieces": n_pieces,
        "first_sequence": np.repeat(n_sequences.cumsum() - n_sequences, n_runs),
        "each": per_sequence,
        "offset": token_offsets
        - token_offsets[np.arange(len(length)) - positions_in_group(n_runs)],
    }


def _fit_patterns_and_residuals(
    histogram: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return the selected patterns, their repeat counts and a best-fit packing of residual pieces.

    Patterns of short pieces can use up those needed to pair with long pieces (over half the
    capacity). Such patterns are dropped if that reduces the number of sequences.
    """
    patterns = enumerate_full_patterns(histogram)
    repeats = round_repeats(patterns, fit_repeats(patterns, histogram), histogram)

    def build_plan(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        used = count_used_pieces(patterns[:, mask], repeats[mask], len(histogram))
        return (
            patterns[:, mask],
            repeats[mask],
            best_fit_decreasing(histogram - used.astype(np.int64)),
        )

    has_long_piece = patterns[0] > (len(histogram) - 1) / 2
    plans = build_plan(repeats > 0), build_plan((repeats > 0) & has_long_piece)
    return min(
        plans, key=lambda plan: plan[1].sum() + sum(count for _, count in plan[2])
    )
