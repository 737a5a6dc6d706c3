"""Bin packing for a bounded group of items: best-fit decreasing followed by local search.

The search swaps items between pairs of underfull bins (single moves, 1-for-1 or 2-for-1 swaps).
It accepts swaps that increase the sum of squared bin loads, which shifts load toward fuller bins
until the lighter ones are empty. To escape local optima, it also accepts swaps that transfer all
of a bin's free space to a full bin, leaving the objective unchanged.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import numpy as np

# Number of swap candidates per bin, resampled every round.
_CANDIDATES_PER_BIN = 4
# Each round samples one full bin per underfull bin, plus this many extra full bins.
_EXTRA_PARTNER_BINS = 64
_SUBSETS = [
    subset
    for size in (0, 1, 2)
    for subset in combinations(range(_CANDIDATES_PER_BIN), size)
]
_SUBSET_MASKS = np.array(
    [[slot in subset for slot in range(_CANDIDATES_PER_BIN)] for subset in _SUBSETS]
)
_GIVEN, _TAKEN = np.array(
    [
        (left_idx, right_idx)
        for left_idx, left_subset in enumerate(_SUBSETS)
        for right_idx, right_subset in enumerate(_SUBSETS)
        if 1 in (len(left_subset), len(right_subset))
    ]
).T


def pack_bins(sizes: np.ndarray, capacity: int, rounds: int) -> np.ndarray:
    """Pack the items and return each item's bin ID, numbered consecutively from 0."""
    bin_ids = improve_packing(
        sizes, best_fit_decreasing(sizes, capacity), capacity, rounds
    )
    return np.unique(bin_ids, return_inverse=True)[1]


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bin_ids = np.empty(len(sizes), np.int64)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        idx = bisect_left(residuals, size)
        if idx == len(residuals):
            bin_id = num_bins
            residual = capacity
            num_bins = num_bins + 1
        else:
            residual = residuals[idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(bin_id)
        bin_ids[item] = bin_id
    return bin_ids


def improve_packing(
    sizes: np.ndarray, bin_ids: np.ndarray, capacity: int, rounds: int
) -> np.ndarray:
    """Improve the assignment ``bin_ids`` with up to ``rounds`` rounds of local search.

    Each round pairs up the underfull bins and a sample of full bins, then applies the best swap
    for each pair. To find promising pairs, bins are sorted by a size they could send, or the size
    they would need in return to become full, and adjacent bins are paired. The search stops early
    once at most one bin is underfull. Sampling uses a fixed seed.
    """
    bin_ids = bin_ids.copy()
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        loads = np.bincount(bin_ids, sizes).astype(np.int64)
        underfull_bins = np.flatnonzero((loads > 0) & (loads < capacity))
        if len(underfull_bins) < 2:
            break
        full_bins = rng.permutation(np.flatnonzero(loads == capacity))
        selected_bins = np.append(
            underfull_bins, full_bins[: len(underfull_bins) + _EXTRA_PARTNER_BINS]
        )
        candidates = _sample_swap_candidates(bin_ids, selected_bins, len(loads), rng)
        # Empty slots have size 0, so a subset containing one equals the subset without it.
        subset_sums = np.where(candidates >= 0, sizes[candidates], 0) @ _SUBSET_MASKS.T
        num_selected = len(selected_bins)
        sort_keys = subset_sums[
            np.arange(num_selected), rng.integers(len(_SUBSETS), size=num_selected)
        ]
        sort_keys += (capacity - loads[selected_bins]) * rng.integers(
            2, size=num_selected
        )
        order = np.argsort(sort_keys + rng.random(num_selected))[num_selected % 2 :]
        paired_bins = selected_bins[order]
        candidates = candidates[order]
        subset_sums = subset_sums[order]
        left, right = paired_bins[0::2], paired_bins[1::2]
        delta = subset_sums[1::2, _TAKEN] - subset_sums[0::2, _GIVEN]
        left_load = loads[left, None]
        right_load = loads[right, None]
        is_feasible = (left_load + delta <= capacity) & (right_load - delta <= capacity)
        half_gain = np.where(
            is_feasible & (delta != 0), delta * (left_load - right_load + delta), -1
        )
        best_swaps = half_gain.argmax(axis=1)
        is_accepted = half_gain.max(axis=1) >= 0
        for items, subsets, target in (
            (candidates[0::2], _GIVEN, right),
            (candidates[1::2], _TAKEN, left),
        ):
            pair, slot = np.nonzero(
                _SUBSET_MASKS[subsets[best_swaps]] & (items >= 0) & is_accepted[:, None]
            )
            bin_ids[items[pair, slot]] = target[pair]
    return bin_ids


def _sample_swap_candidates(
    bin_ids: np.ndarray,
    selected_bins: np.ndarray,
    num_bins: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return one row of randomly sampled item indices per selected bin, padded with -1."""
    bin_to_row = np.full(num_bins, -1)
    bin_to_row[selected_bins] = np.arange(len(selected_bins))
    items = np.flatnonzero(bin_to_row[bin_ids] >= 0)
    items = items[np.argsort(bin_to_row[bin_ids[items]] + rng.random(len(items)) / 2)]
    rows = bin_to_row[bin_ids[items]]
    slots = np.arange(len(items)) - rows.searchsorted(rows)
    candidates = np.full((len(selected_bins), _CANDIDATES_PER_BIN), -1)
    is_sampled = slots < _CANDIDATES_PER_BIN
    candidates[rows[is_sampled], slots[is_sampled]] = items[is_sampled]
    return candidates
