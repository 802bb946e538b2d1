"""Segment words into SentencePiece pieces using a suffix array.

The words in a batch are concatenated and their suffixes sorted. A binary search for each piece finds
the range of suffixes that start with it, and each occurrence becomes an edge in the lattice. Edges
are sorted by end position and relaxed in that order, vectorized across all words.

A unigram model keeps the edge on the best-scoring (Viterbi) path. A BPE model keeps the one edge that
is compatible with the preceding piece, meaning no merge would cross their boundary. These edges
exactly reproduce the result of applying the BPE merges.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import Literal

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starhouse.llm.arrays import get_element_indices, find_run_starts

ModelType = Literal["bpe", "unigram"]
Edges = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]

_NO_MERGE_RANK = np.iinfo(np.int32).max
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 2_000_003


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` symbols using prefix doubling."""
    rank, width = symbols.astype(np.int64) + 1, 1
    while width < depth:
        if rank.max() >= 2**31:
            rank = np.unique(rank, return_inverse=True)[1] + 1
        rank = rank * (rank.max() + 1) + np.pad(rank, (0, width))[width:]
        width *= 2
    return np.argsort(rank)


class Lattice:
    """Segments words into the given pieces. Out-of-vocabulary characters get the id ``len(scores)``."""

    def __init__(self, scores: Mapping[str, float], model_type: ModelType):
        pieces = list(scores)
        self.unknown = len(pieces)
        self._lengths = np.array([*map(len, pieces), 1])
        self._alphabet, char_ids = np.unique(
            to_code_points("".join(pieces)), return_inverse=True
        )
        self._spellings = np.zeros((len(pieces), self._lengths.max()), np.int32)
        self._spellings[get_element_indices(self._lengths[:-1])] = char_ids + 1
        self._rule = {"bpe": _BpeSegmenter, "unigram": _UnigramSegmenter}[model_type](
            scores
        )

    def segment(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment concatenated words and return the start offset and id of each piece."""
        word_idx, char_idx = get_element_indices(lengths)
        char_ids = np.minimum(
            np.searchsorted(self._alphabet, code_points), len(self._alphabet) - 1
        )
        # A zero sentinel ends each word and replaces unknown characters, so no piece matches across either.
        position = np.arange(len(code_points)) + word_idx
        text = np.zeros(len(code_points) + len(lengths), np.int32)
        text[position] = np.where(
            self._alphabet[char_ids] == code_points, char_ids + 1, 0
        )

        start, piece_ids = self._occurrences(text)
        in_vocab = np.zeros(len(text), bool)
        in_vocab[start[self._lengths[piece_ids] == 1]] = True
        unmatched = position[~in_vocab[position]]
        start, piece_ids = np.append(start, unmatched), np.append(
            piece_ids, np.full(len(unmatched), self.unknown)
        )

        offset_in_word = np.zeros(len(text), np.min_scalar_type(lengths.max()))
        offset_in_word[position + 1] = char_idx + 1
        stop = start + self._lengths[piece_ids]
        order = np.argsort(offset_in_word[stop], kind="stable")
        start, stop, piece_ids = start[order], stop[order], piece_ids[order]
        edge_ranges = pairwise([*find_run_starts(offset_in_word[stop]), len(order)])
        last_piece = np.full(len(text), self.unknown)
        self._rule.relax(
            ((start[a:b], stop[a:b], piece_ids[a:b]) for a, b in edge_ranges),
            last_piece,
        )

        selected = np.full(len(text), -1)
        ends = np.cumsum(lengths + 1) - 1
        while len(ends := ends[offset_in_word[ends] > 0]):
            piece_ids = last_piece[ends]
            ends = ends - self._lengths[piece_ids]
            selected[ends] = piece_ids
        piece_starts = np.flatnonzero(selected[position] >= 0)
        return piece_starts, selected[position[piece_starts]]

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece occurrence, using two binary searches per piece."""
        depth = self._spellings.shape[1]
        suffixes = build_suffix_array(text, depth)
        prefixes = sliding_window_view(np.pad(text, (0, depth)), depth)
        is_present = np.bincount(text, minlength=len(self._alphabet) + 1) > 0
        piece_ids = np.flatnonzero(is_present[self._spellings].all(axis=1))
        patterns = self._spellings[piece_ids]
        rows = np.arange(len(piece_ids))

        def count_suffixes(below: int) -> np.ndarray:
            count = np.zeros(len(piece_ids), np.int64)
            for power in reversed(range(len(text).bit_length())):
                probe = np.minimum(count + 2**power, len(text))
                difference = (prefixes[suffixes[probe - 1]] - patterns) * (patterns > 0)
                count = np.where(
                    difference[rows, (difference != 0).argmax(axis=1)] < below,
                    probe,
                    count,
                )
            return count

        low = count_suffixes(below=0)
        high = count_suffixes(below=1)
        pattern_idx, offset = get_element_indices(high - low)
        return suffixes[low[pattern_idx] + offset], piece_ids[pattern_idx]


class _UnigramSegmenter:
    def __init__(self, scores: Mapping[str, float]):
        self._scores = np.array(
            [*scores.values(), min(scores.values()) - _UNKNOWN_PENALTY]
        )

    def relax(self, edges: Edges, last_piece: np.ndarray) -> None:
        best_scores = np.zeros(len(last_piece))
        for start, stop, piece_ids in edges:
            path_scores = best_scores[start] + self._scores[piece_ids]
            order = np.lexsort((start, -path_scores, stop))
            best_edges = order[find_run_starts(stop[order])]
            best_scores[stop[best_edges]], last_piece[stop[best_edges]] = (
                path_scores[best_edges],
                piece_ids[best_edges],
            )


class _BpeSegmenter:
    """Checks whether BPE preserves the boundary between two pieces by replaying their merges in rank order."""

    def __init__(self, scores: Mapping[str, float]):
        vocab = {piece: piece_id for piece_id, piece in enumerate(scores)}
        ranks = np.unique(-np.array(list(scores.values())), return_inverse=True)[
            1
        ].tolist()
        merge_ranks = dict(zip(scores, ranks, strict=True))
        self._count = len(vocab) + 1
        # For each piece and merge step, store the next merge's rank and the current first and last parts.
        shape = (self._count, max(map(len, scores)))
        self._next_rank = np.full(shape, _NO_MERGE_RANK, np.int32)
        self._first = np.full(shape, len(vocab))
        self._last = np.full(shape, len(vocab))
        self._is_reachable = np.ones(self._count, bool)
        pair_ranks = {self._count**2: _NO_MERGE_RANK}
        for piece, piece_id in vocab.items():
            for step, (parts, rank) in enumerate(_merge_steps(piece, merge_ranks)):
                self._next_rank[piece_id, step] = rank
                self._first[piece_id, step] = vocab.get(parts[0], len(vocab))
                self._last[piece_id, step] = vocab.get(parts[-1], len(vocab))
            self._is_reachable[piece_id] = len(parts) == 1
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    pair_ranks[
                        vocab[piece[:split]] * self._count + vocab[piece[split:]]
                    ] = ranks[piece_id]
        self._join_keys, self._join_ranks = np.array(
            sorted(pair_ranks.items())
        ).T.copy()
        self._remembered = np.full(_PAIR_CACHE_SIZE, -1)

    def relax(self, edges: Edges, last_piece: np.ndarray) -> None:
        for start, stop, piece_ids in edges:
            pair_keys = last_piece[start] * self._count + piece_ids
            # A cache entry is the pair key times two, plus one if the pair is compatible.
            entries = self._remembered[pair_keys % _PAIR_CACHE_SIZE]
            if (is_cache_miss := entries >> 1 != pair_keys).any():
                new_keys, inverse = np.unique(
                    pair_keys[is_cache_miss], return_inverse=True
                )
                self._remembered[new_keys % _PAIR_CACHE_SIZE] = new_entries = (
                    2 * new_keys + self._stay_apart(new_keys)
                )
                entries[is_cache_miss] = new_entries[inverse]
            is_compatible = entries & 1 == 1
            last_piece[stop[is_compatible]] = piece_ids[is_compatible]

    def _stay_apart(self, pair_keys: np.ndarray) -> np.ndarray:
        left, right = np.divmod(pair_keys, self._count)
        is_compatible = self._is_reachable[right]
        pending = np.arange(len(pair_keys))
        left = left * self._next_rank.shape[1]
        right = right * self._next_rank.shape[1]
        while len(pending):
            left_rank = self._next_rank.take(left)
            right_rank = self._next_rank.take(right)
            keys = self._last.take(left) * self._count + self._first.take(right)
            key_idx = np.searchsorted(self._join_keys, keys)
            boundary_rank = np.where(
                self._join_keys[key_idx] == keys,
                self._join_ranks[key_idx],
                _NO_MERGE_RANK,
            )
            # Rank ties are broken by applying the leftmost merge first.
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_compatible[pending[is_merged]] = False
            is_active = ~is_merged & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible


def _merge_steps(
    piece: str, merge_ranks: Mapping[str, int]
) -> Iterator[tuple[list[str], int]]:
    """Yield the parts of a piece at each BPE merge step, along with the rank of the next merge."""
    parts, rank = list(piece), 0
    while rank != _NO_MERGE_RANK:
        candidates = (
            (merge_ranks.get(a + b, _NO_MERGE_RANK), idx)
            for idx, (a, b) in enumerate(pairwise(parts))
        )
        rank, idx = min(candidates, default=(_NO_MERGE_RANK, 0))
        yield parts, rank
        parts = [*parts[:idx], "".join(parts[idx : idx + 2]), *parts[idx + 2 :]]
