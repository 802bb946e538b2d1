"""Word shingles and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins").

Two sets of sizes r and s with Jaccard similarity at least t have a Hamming distance of at most
(r + s)(1 - t)/(1 + t). Within each size band, the shingle domain is split into partitions of three
parts, and each pair of parts in a partition yields a signature: a hash of the set's elements in
those parts. Changing all three signatures of a partition takes at least two differing elements. The
distance bound is too small for that to happen in every partition, so similar sets always share a
signature.

Each band has slightly more partitions than required. This lets each set emit only its most selective
signatures, just enough to guarantee a match within the distance bound. All sets rank signatures by
the same rule, which preserves the guarantee while skipping empty and boilerplate signatures.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starhouse.llm.arrays import sizes_to_offsets, get_element_indices, split_words
from starhouse.llm.hashing import mix64

_PARTS = 3
_PARTITION_FACTOR = 1.3
# Selectivity weight of a shingle outside the common set. Common shingles have weight 1.
_RARE_WEIGHT = 16
_MAX_SELECTIVITY = 2**10 - 1
_COMMON_TABLE_BITS = 24


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes as a flat array with offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocab = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.index
    ]
    word_counts = np.diff(words.bounds)
    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    text_idx, position = get_element_indices(sizes)
    starts = words.bounds[text_idx] + position
    num_words = word_counts[text_idx]
    shingles = np.zeros(len(text_idx), np.uint64)
    for i in range(width):
        shingles = mix64(
            shingles + hashes.take(starts + i, mode="clip") * (i < num_words)
        )

    offsets = sizes_to_offsets(sizes)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_first = (position == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard threshold. ``common`` shingles reduce candidates without affecting results."""

    threshold: Fraction
    common: np.ndarray

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's signatures as a flat array with offsets. Pairs match in the larger set's size band."""
        sizes = np.diff(offsets)
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        band_limits = self._band_tops(int(max_match_size.max(initial=1)))
        base_band = np.searchsorted(band_limits, sizes)
        # Expand to one entry per (set, band) pair.
        set_idx, band_offset = get_element_indices(
            np.where(
                sizes > 0,
                np.searchsorted(band_limits, max_match_size) - base_band + 1,
                0,
            )
        )
        band = base_band[set_idx] + band_offset
        max_distance = self._most_differences(
            sizes[set_idx] + np.minimum(max_match_size[set_idx], band_limits[band])
        )
        num_partitions = np.ceil(
            (self._most_differences(2 * band_limits[band]) + 1) * _PARTITION_FACTOR / 2
        ).astype(np.int64)
        num_parts = num_partitions * _PARTS
        part_offsets = sizes_to_offsets(num_parts)

        entry_idx, position = get_element_indices(sizes[set_idx])
        shingle_idx = offsets[set_idx][entry_idx] + position
        part_idx = part_offsets[entry_idx] + (
            shingles[shingle_idx] % num_parts.astype(np.uint64)[entry_idx]
        ).astype(np.int64)
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        weights = np.zeros(part_offsets[-1], np.int64)
        np.add.at(part_hashes, part_idx, shingles[shingle_idx])
        np.add.at(weights, part_idx, self._weights(shingles)[shingle_idx])

        entry_idx, slot = get_element_indices(num_parts)
        rank = (
            _MAX_SELECTIVITY - np.minimum(_sum_other_parts(weights), _MAX_SELECTIVITY)
        ) << 32 | slot
        order = part_offsets[entry_idx] + (np.sort(entry_idx << 42 | rank) & 2**32 - 1)
        cumulative_bound = sizes_to_offsets(_hamming_bound_increments(rank)[order])
        selected = order[
            cumulative_bound[:-1] - cumulative_bound[part_offsets[entry_idx]]
            <= max_distance[entry_idx]
        ]

        signatures = _sum_other_parts(part_hashes)[selected] + mix64(
            band[entry_idx[selected]] << 32 | slot[selected]
        )
        return signatures, np.searchsorted(
            set_idx[entry_idx[selected]], np.arange(len(offsets))
        )

    def _band_tops(self, max_size: int) -> np.ndarray:
        """Return each band's maximum set size. Bands are wide enough that half the sets need only their own band."""
        band_limits = [1]
        while band_limits[-1] < max_size:
            band_limits.append(
                ceil(band_limits[-1] * max(self.threshold**-2, Fraction(11, 10)))
            )
        return np.array(band_limits)

    def _most_differences(self, sum_of_sizes: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return sum_of_sizes * ratio.numerator // ratio.denominator

    def _weights(self, shingles: np.ndarray) -> np.ndarray:
        is_common = np.zeros(2**_COMMON_TABLE_BITS, bool)
        is_common[self.common >> 64 - _COMMON_TABLE_BITS] = True
        return np.where(is_common[shingles >> 64 - _COMMON_TABLE_BITS], 1, _RARE_WEIGHT)


def _sum_other_parts(values: np.ndarray) -> np.ndarray:
    """For each part, sum the other parts in its partition, giving one value per enumerated subset."""
    parts = values.reshape(-1, _PARTS)
    return (sum(parts.T)[:, None] - parts).ravel()


def _hamming_bound_increments(rank: np.ndarray) -> np.ndarray:
    """Return each signature's Hamming bound increment: 1 for a partition's first and last by rank, otherwise 0."""
    parts = rank.reshape(-1, _PARTS)
    min_rank = np.minimum.reduce(list(parts.T))
    max_rank = np.maximum.reduce(list(parts.T))
    return ((parts == min_rank[:, None]) | (parts == max_rank[:, None])).ravel()
