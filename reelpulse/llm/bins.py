"""Bin packing within a single task: a best-fit decreasing heuristic and a lower bound for evaluating its result."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# Largest k for which the Fekete-Schepers function with rounding step 1/k is evaluated, starting from k = 2.
MAX_DUAL_FEASIBLE_PARAM = 32


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin ID, placing items longest first in the bin that leaves the least free space."""
    assignments = np.empty(len(lengths), np.int64)
    num_bins = 0
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(free_spaces, length)
        if best_fit_index == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
        assignments[item_index] = bin_id
    return assignments


def compute_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual feasible functions (Fekete and Schepers, 2001).

    These functions rescale items so that any set that fits in a bin still fits, making the rescaled total a valid bound.
    The identity and each rounding function are evaluated at every threshold: items below the threshold are dropped, and
    items above ``capacity - threshold`` count as a full bin. This subsumes the L1 and L2 bounds of Martello and Toth.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    thresholds = np.append(sizes[2 * sizes <= capacity], 0)
    medium_start = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    num_large = len(lengths) - np.append(0, np.cumsum(counts))[large_start]
    scalings = [(sizes, capacity)]
    for k in range(2, MAX_DUAL_FEASIBLE_PARAM + 1):
        quotients, remainders = np.divmod(sizes * k, capacity)
        scalings.append(
            (
                np.where(remainders == 0, sizes * (k - 1), quotients * capacity),
                capacity * (k - 1),
            )
        )

    bound = min(len(lengths), 1)
    for scaled_sizes, scaled_capacity in scalings:
        prefix_sums = np.append(0, np.cumsum(scaled_sizes * counts))
        bound = max(
            bound,
            int(
                (
                    num_large
                    + (
                        prefix_sums[large_start]
                        - prefix_sums[medium_start]
                        + scaled_capacity
                        - 1
                    )
                    // scaled_capacity
                ).max()
            ),
        )
    return bound
