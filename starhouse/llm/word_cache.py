"""Word-level token cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starhouse.llm.arrays import Words, get_list_offsets, build_list_array


class WordCache:
    """Cache token ids for up to ``capacity`` words, evicting the least frequently used half when full."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], capacity: int = 2**20
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._tokens = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, words: Words) -> pa.Array:
        """Return the list of token ids for each text."""
        # Look up the cached words in the input words, which builds the smaller of the two hash tables.
        input_indices = (
            pc.index_in(self._words, words.distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(words.distinct), -1)
        slots[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(slots < 0)):
            slots[misses] = len(self._words) + np.arange(len(misses))
            self._learn(words.distinct.take(misses).cast(pa.string()))
        self._uses[slots] += 1

        tokens = self._tokens.take(slots).take(words.index)
        if len(self._words) > self._capacity:
            retained_slots = np.argsort(-self._uses)[: self._capacity // 2]
            self._words, self._tokens, self._uses = (
                self._words.take(retained_slots),
                self._tokens.take(retained_slots),
                self._uses[retained_slots],
            )
        return build_list_array(
            tokens.flatten(), get_list_offsets(tokens)[words.bounds]
        )

    def _learn(self, words: pa.Array) -> None:
        self._tokens = pa.concat_arrays([self._tokens, self._encode_words(words)])
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.concatenate([self._uses, np.zeros(len(words), np.int32)])
