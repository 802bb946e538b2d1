"""Moving between Arrow columns and flat NumPy arrays inside a task.

Lists of lists are held flat, with ``bounds``: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starhouse.llm.tasks import ROW_BYTES


class Words(NamedTuple):
    """The words of some texts: each as an ``index`` into the ``distinct`` ones, with ``bounds`` per text."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space: the space and the characters from tab to carriage return."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return Words.of(
        words.filter(filled), sizes_to_offsets(filled)[get_list_offsets(lists)]
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Runs of rows with about ``max_bytes`` of text each, which bounds a task's memory. No text is cut."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64)
    return (
        slice(start, stop)
        for start, stop in pairwise([*find_run_starts(ends // max_bytes), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``max_bytes`` in their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], max_bytes)
    )


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The opposite of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def build_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().to_numpy())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_element_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of the given sizes laid end to end: the list of each element, and its place in that list."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - sizes_to_offsets(sizes)[owner]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
