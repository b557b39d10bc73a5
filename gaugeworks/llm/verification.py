"""Verify candidate pairs in a bounded batch of shingle sets, keeping only the edges that merge groups."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def merge_similar_groups(
    shingle_sets: Sequence[np.ndarray],
    band_keys: np.ndarray,
    group_ids: np.ndarray,
    threshold: Fraction,
    left_count: int | None = None,
) -> list[tuple[int, int]]:
    """Merge the groups of shingle sets that share a band key and have Jaccard similarity of at least `threshold`.

    If `left_count` is given, only the first `left_count` sets are compared against the rest. Pairs already in
    the same group are skipped. Returns (group id, smallest id it was merged with) for each group that changed.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids.astype(np.int32), np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(vocabulary), bool)
    roots = group_ids.copy()

    def meets_threshold(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator * threshold.denominator >= denominator * threshold.numerator

    for i in range(len(shingle_sets) - 1 if left_count is None else left_count):
        right_slice = slice(i + 1 if left_count is None else left_count, None)
        size_mask = meets_threshold(
            np.minimum(sizes[right_slice], sizes[i]),
            np.maximum(sizes[right_slice], sizes[i]),
        )
        candidates = right_slice.start + np.flatnonzero(
            size_mask & (roots[right_slice] != roots[i])
        )
        candidates = candidates[(band_keys[candidates] == band_keys[i]).any(axis=1)]
        if not len(candidates):
            continue
        in_current_set[shingle_sets[i]] = True
        is_shared = in_current_set.take(
            np.concatenate([shingle_sets[j] for j in candidates.tolist()])
        )
        in_current_set[shingle_sets[i]] = False
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matches = candidates[
            meets_threshold(
                intersection_sizes, sizes[i] + sizes[candidates] - intersection_sizes
            )
        ]
        if len(matches):
            roots_to_merge = np.append(roots[matches], roots[i])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    changed = roots != group_ids
    return sorted(
        set(zip(group_ids[changed].tolist(), roots[changed].tolist(), strict=True))
    )
