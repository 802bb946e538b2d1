"""Hash-based suffix sorting.

The longest common prefix (LCP) of two suffixes is found by binary search over prefix hashes, and the
next byte determines their order. The merge sort vectorises the comparisons at each level. The result
is verified by comparing adjacent suffixes byte by byte. If a hash collision produced the wrong order,
the sort is retried with a different hash base, so results are always exact.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starhouse.llm.arrays import get_element_indices, find_run_starts
from starhouse.llm.hashing import GOLDEN_GAMMA, HashedText, mix64

# At 1024 bytes or more, polynomial hashes modulo 2**64 have inputs that collide for every base.
MAX_DEPTH = 1023
_VERIFY_BATCH_SIZE = 2**15


def find_min_owners(
    text: HashedText,
    starts: np.ndarray,
    depths: np.ndarray,
    keys: np.ndarray,
    owners: np.ndarray,
) -> np.ndarray:
    """For each suffix, truncated to its depth, return the minimum owner among equal suffixes with the same key.

    Suffixes are first grouped by key, depth and prefix hash. Groups with a single owner skip the sort.
    """
    group_keys = mix64(text.hashes(starts, depths // 2) ^ keys) << 10 | depths.astype(
        np.uint64
    )
    order = np.argsort(group_keys)
    group_starts = find_run_starts(group_keys[order])
    group_sizes = np.diff(group_starts, append=len(order))
    has_multiple_owners = np.minimum.reduceat(
        owners[order], group_starts
    ) < np.maximum.reduceat(owners[order], group_starts)
    candidates = order[np.repeat(has_multiple_owners, group_sizes)]

    suffix_order, equals_previous = sort_suffixes(
        text, starts[candidates], depths[candidates], group_sizes[has_multiple_owners]
    )
    candidates = candidates[suffix_order]
    min_owners = owners.copy()
    min_owners[candidates] = np.minimum.reduceat(
        owners[candidates], np.flatnonzero(~equals_previous)
    )[np.cumsum(~equals_previous) - 1]
    return min_owners


def sort_suffixes(
    text: HashedText, starts: np.ndarray, depths: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depths`` bytes within consecutive groups of ``group_sizes``.

    All suffixes in a group must have the same depth. Returns the sorting permutation and a mask, in
    sorted order, of the suffixes that equal their predecessor.
    """
    non_first_idx = np.flatnonzero(get_element_indices(group_sizes)[1])
    while True:
        order = _mergesort(text, starts, depths, group_sizes)
        comparisons = _compare_bytes(
            text.data,
            starts[order[non_first_idx - 1]],
            starts[order[non_first_idx]],
            depths[non_first_idx],
        )
        if not (comparisons > 0).any():
            equals_previous = np.zeros(len(starts), bool)
            equals_previous[non_first_idx] = comparisons == 0
            return order, equals_previous
        text = HashedText(text.data, (text.base * GOLDEN_GAMMA + 2) % 2**64)


def common_prefix_lengths(
    text: HashedText, first: np.ndarray, second: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return the hash-based longest common prefix length of each suffix pair, capped at its depth."""
    lcp_lengths = depths.copy()
    differing = np.flatnonzero(
        text.hashes(first, depths) != text.hashes(second, depths)
    )
    first = first[differing]
    second = second[differing]
    depths = depths[differing]
    matched_lengths = np.zeros_like(depths)
    for power in reversed(range(int(depths.max(initial=0)).bit_length())):
        probe_lengths = np.minimum(matched_lengths + 2**power, depths)
        matched_lengths = np.where(
            text.hashes(first, probe_lengths) == text.hashes(second, probe_lengths),
            probe_lengths,
            matched_lengths,
        )
    lcp_lengths[differing] = matched_lengths
    return lcp_lengths


def _mergesort(
    text: HashedText, starts: np.ndarray, depths: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    order = np.arange(len(starts))

    def precedes(first_idx: np.ndarray, second_idx: np.ndarray) -> np.ndarray:
        first = starts[order[first_idx]]
        second = starts[order[second_idx]]
        mismatch_offsets = np.minimum(
            common_prefix_lengths(text, first, second, depths[first_idx]),
            depths[first_idx] - 1,
        )
        return (
            text.data[first + mismatch_offsets] < text.data[second + mismatch_offsets]
        )

    group_ends, width = np.cumsum(group_sizes), 1
    while (is_unsorted := group_sizes > width).any():
        group_ends = group_ends[is_unsorted]
        group_sizes = group_sizes[is_unsorted]
        group_idx, pair_idx = get_element_indices(
            (group_sizes + width - 1) // (2 * width)
        )
        midpoints = (group_ends - group_sizes)[group_idx] + (2 * pair_idx + 1) * width
        needs_merge = precedes(midpoints, midpoints - 1)
        midpoints = midpoints[needs_merge]
        group_idx = group_idx[needs_merge]

        # Binary search the left run for the insertion point of each suffix in the right run.
        right_sizes = np.minimum(width, group_ends[group_idx] - midpoints)
        merge_idx, position = get_element_indices(right_sizes)
        midpoint = midpoints[merge_idx]
        right_idx = midpoint + position
        low = midpoint - width
        high = midpoint
        for _ in range(width.bit_length()):
            probe = (low + high) // 2
            search_left = (low == high) | precedes(right_idx, probe)
            low = np.where(search_left, low, probe + 1)
            high = np.where(search_left, probe, high)
        # Force insertion points to be non-decreasing, so the order stays a permutation even after a hash collision.
        targets = np.maximum.accumulate(low) + position

        merge_idx, position = get_element_indices(right_sizes + width)
        slots = midpoints[merge_idx] - width + position
        left_values = order[slots[position < width]]
        right_values = order[right_idx]
        order[targets] = right_values
        order[np.delete(slots, np.searchsorted(slots, targets))] = left_values
        width *= 2
    return order


def _compare_bytes(
    data: np.ndarray, first: np.ndarray, second: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Compare suffix pairs bytewise: negative if the first is smaller, zero if equal, positive if greater."""
    width = int(depths.max(initial=1))
    suffixes = sliding_window_view(np.pad(data, (0, width)), width)
    mismatch_offsets = np.zeros_like(depths)
    for start in range(0, len(first), _VERIFY_BATCH_SIZE):
        batch = slice(start, start + _VERIFY_BATCH_SIZE)
        mismatch_offsets[batch] = (
            suffixes[first[batch]] != suffixes[second[batch]]
        ).argmax(axis=1)
    mismatch_offsets = np.minimum(mismatch_offsets, depths - 1)
    return (
        data[first + mismatch_offsets].astype(np.int16)
        - data[second + mismatch_offsets]
    )
