"""SentencePiece encoding and decoding as Spark column expressions.

The model file provides the vocabulary, scores and text normalisation. Segmentation is done by
``piece_lattice``, and only for words that are not already in the worker's cache.
"""

import re
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from sentencepiece import SentencePieceProcessor

from starhouse.llm.arrays import (
    Words,
    sizes_to_offsets,
    unflatten_strings,
    get_element_indices,
    flatten_strings,
    get_list_offsets,
    build_list_array,
    slice_by_bytes,
)
from starhouse.llm.piece_lattice import Lattice, ModelType, to_code_points
from starhouse.llm.tasks import configure_worker_pythonpath
from starhouse.llm.word_cache import WordCache

# SentencePiece represents a space with this character.
_SPACE = "▁"
_BATCH_BYTES = 2**22
_LATTICE_BYTES = 2**20
_DECODE_BATCH_SIZE = 256


class PieceTokenizer:
    """Tokenizer backed by a SentencePiece ``.model`` file.

    The model must use byte fallback, with no user-defined symbols and no pieces that span words.
    Encoding and decoding are row-wise, so duplicate rows, extra columns and empty DataFrames need
    no special handling.
    """

    def __init__(self, model_path: str, model_type: ModelType = "bpe"):
        self._model = (Path(model_path).read_bytes(), model_type)
        _get_codec(*self._model)

    def encode(self, text: Column | str) -> Column:
        """Encode text as SentencePiece token ids, without BOS or EOS. Null or empty text gives an empty array."""

        @arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return _get_codec(*self._model).encode(texts)

        configure_worker_pythonpath(SparkSession.active())
        return encode_pieces(coalesce(text, lit("")))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, recovering the original unless the model's normalisation changed it.

        The format does not distinguish a space from U+2581, so both decode to a space. Null arrays, null
        ids and control ids decode to an empty string. Out-of-vocabulary ids decode as the unknown token,
        and invalid UTF-8 bytes as U+FFFD.
        """

        @arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return _get_codec(*self._model).decode(id_lists)

        configure_worker_pythonpath(SparkSession.active())
        return decode_pieces(ids)


class _Codec:
    def __init__(self, model: bytes, model_type: ModelType):
        self._model_type = model_type
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ordinary_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        self._scores = {
            processor.id_to_piece(i): processor.get_score(i) for i in self._ordinary_ids
        }
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            np.int32,
        )
        spans_words = re.compile(f"[^{_SPACE}]{_SPACE}").search
        if processor.unk_id() in self._byte_ids or any(map(spans_words, self._scores)):
            raise ValueError(
                "the model needs byte fallback, and its pieces must not span words"
            )

        surfaces = [
            b"" if processor.is_control(i) else processor.id_to_piece(i).encode()
            for i in ids
        ]
        self._opens_word = np.array(
            [surface.startswith(_SPACE.encode()) for surface in surfaces]
        )
        surfaces = [surface.replace(_SPACE.encode(), b" ") for surface in surfaces]
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for value, byte_id in enumerate(self._byte_ids):
            surfaces[byte_id] = bytes([value])
        self._surfaces = pa.array(surfaces)
        self._adds_space = processor.normalize("a").startswith(_SPACE)
        self._cache = WordCache(self._encode_words, capacity=2**19)

    @cached_property
    def _lattice(self) -> Lattice:
        return Lattice(self._scores, self._model_type)

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks = [
            self._cache.encode(self._words(texts[rows]))
            for rows in slice_by_bytes(texts, _BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODE_BATCH_SIZE)
        chunks = [
            self._decode_some(
                id_lists[start : start + _DECODE_BATCH_SIZE].fill_null([])
            )
            for start in starts
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _words(self, texts: pa.Array) -> Words:
        """Normalise the texts and split them into words before each run of spaces."""
        data, text_offsets = flatten_strings(
            pa.array(map(self._processor.normalize, texts.to_pylist()), pa.string())
        )
        first, second, third = _SPACE.encode()
        space_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = True
        is_boundary[space_offsets + 3] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return Words.of(
            unflatten_strings(data, word_offsets).view(pa.string()),
            np.searchsorted(word_offsets, text_offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._segment(words[rows])
                for rows in slice_by_bytes(words, _LATTICE_BYTES)
            ]
        )

    def _segment(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, using byte fallback for out-of-vocabulary characters."""
        data, _ = flatten_strings(words)
        lengths = pc.utf8_length(words).to_numpy()
        piece_starts, pieces = self._lattice.segment(
            to_code_points(data.tobytes().decode()), lengths
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_unknown = pieces == self._lattice.unknown
        token_counts = np.where(is_unknown, np.diff(char_offsets)[piece_starts], 1)
        piece_idx, byte_idx = get_element_indices(token_counts)
        fallback_ids = self._byte_ids[
            data[char_offsets[piece_starts][piece_idx] + byte_idx]
        ]
        ids = np.where(
            is_unknown[piece_idx],
            fallback_ids,
            np.array([*self._ordinary_ids, 0], np.int32)[pieces[piece_idx]],
        )
        return build_list_array(
            ids,
            sizes_to_offsets(token_counts)[
                np.searchsorted(piece_starts, sizes_to_offsets(lengths))
            ],
        )

    def _decode_some(self, id_lists: pa.Array) -> pa.Array:
        raw_ids = id_lists.flatten()
        row_offsets = sizes_to_offsets(
            raw_ids.is_valid().to_numpy(zero_copy_only=False)
        )[get_list_offsets(id_lists)]
        ids = raw_ids.drop_null().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        data, token_offsets = flatten_strings(self._surfaces.take(ids))
        # Strip the dummy prefix: the space that encoding adds before the first word.
        is_dummy_prefix = np.zeros(len(data) + 1, bool)
        is_dummy_prefix[token_offsets[:-1][self._opens_word[ids]]] = self._adds_space
        starts = token_offsets[row_offsets[:-1]]
        stops = token_offsets[row_offsets[1:]]
        spans = zip(starts + is_dummy_prefix[starts], stops, strict=True)
        return pa.array(
            [
                data[start:stop].tobytes().decode(errors="replace")
                for start, stop in spans
            ],
            pa.string(),
        )


@lru_cache(maxsize=1)
def _get_codec(model: bytes, model_type: ModelType) -> _Codec:
    """Return the worker process's cached codec, so its lookup tables and word cache are reused across tasks."""
    return _Codec(model, model_type)
