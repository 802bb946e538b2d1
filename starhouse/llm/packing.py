"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length pieces plus a remainder (Ding et
al., "Fewer Truncations Improve Language Modeling"). Pieces are hash-partitioned into shards of
bounded size. Within a shard, pieces are sorted by descending length and each is assigned to the
open sequence with the smallest remaining capacity that fits it.
"""

from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from starhouse.llm.arrays import (
    sizes_to_offsets,
    unflatten_strings,
    get_element_indices,
    get_list_offsets,
    build_list_array,
    split_batches,
    split_words,
)
from starhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    estimate_num_shards,
)
from starhouse.llm.word_cache import WordCache

_BATCH_BYTES = 2**22
_WORDS_PER_CALL = 1024
_PIECE_SCHEMA = "id long, start long, length long, doc_tokens long, tokens binary"
_PLACED_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    by_word: bool = False,
    shard_bytes: int = 2**24,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the pieces into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document id, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``tokens`` as little-endian unsigned 32-bit integers, and its
    assigned ``sequence_id`` and ``offset``. Sequence ids are unique but not consecutive. Each task
    packs about ``shard_bytes`` of text.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. If the tokenizer drops whitespace and
    never merges across words, ``by_word`` produces the same ids several times faster.

    A null or empty text encodes to ``end_id`` alone. Duplicate rows and rows with a null id are
    packed normally. Ties in length are broken by id, so the result does not depend on input
    partitioning. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = select_id_and_text(docs, id_column, text_column)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenize_fn = partial(
        _tokenize_and_split,
        definition=definition,
        by_word=by_word,
        end_id=end_id,
        capacity=capacity,
    )
    num_shards = estimate_num_shards(texts, shard_bytes)
    return (
        map_batches(texts, tokenize_fn, _PIECE_SCHEMA)
        .withColumn("shard", pmod(xxhash64("id", "start", "tokens"), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda table: _pack_shard(table, capacity, num_shards), _PLACED_SCHEMA
        )
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``sequence_id``, ``tokens``, ``piece_lengths`` and ``padding``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """

    def concat_binary(chunks: Column) -> Column:
        return aggregate(chunks, lit(b""), lambda acc, chunk: concat(acc, chunk))

    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "tokens"))).alias("pieces"),
        F.sum("length").alias("filled"),
    )
    padded_length = when(bit_count("filled") == 1, col("filled")).otherwise(capacity)
    tokens = rpad(
        concat_binary(col("pieces.tokens")),
        (4 * padded_length).cast("int"),
        lit(pad_id.to_bytes(4, "little")),
    )
    return sequences.select(
        "sequence_id",
        tokens.alias("tokens"),
        col("pieces.length").alias("piece_lengths"),
        (padded_length - col("filled")).alias("padding"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Apply best-fit bin packing in input order and return each item's sequence id and offset."""
    open_sequences = _CapacitySegmentTree(capacity)
    num_sequences = 0
    sequence_ids, offsets = [], []
    for length in lengths:
        sequence_id, remaining = open_sequences.pop_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        if remaining > length:
            open_sequences.push(sequence_id, remaining - length)
        sequence_ids.append(sequence_id)
        offsets.append(capacity - remaining)
    return sequence_ids, offsets


class _CapacitySegmentTree:
    """Segment tree with one leaf per remaining capacity. Each node stores the maximum available in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def push(self, sequence_id: int, remaining: int) -> None:
        self._with_room[remaining].append(sequence_id)
        self._refresh(remaining)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._with_room[remaining].pop()
        self._refresh(remaining)
        return sequence_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


class _Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)

    def whole(self, texts: pa.Array) -> pa.Array:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def by_word(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(split_words(texts))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return build_list_array(
            np.concatenate(ids), sizes_to_offsets(np.concatenate(counts))
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return _Encoder(definition)


def _tokenize_and_split(
    batches: Batches, definition: str, by_word: bool, end_id: int, capacity: int
) -> Batches:
    encode = (
        _get_encoder(definition).by_word if by_word else _get_encoder(definition).whole
    )
    for batch in split_batches(batches, _BATCH_BYTES):
        encoded = encode(batch["text"])
        offsets = get_list_offsets(encoded)
        tokens = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id).astype(
            "<u4"
        )
        doc_tokens = np.diff(offsets) + 1
        doc_idx, piece_idx = get_element_indices(-(-doc_tokens // capacity))
        lengths = np.minimum(doc_tokens[doc_idx] - piece_idx * capacity, capacity)
        yield pa.record_batch(
            {
                "id": batch["id"].take(doc_idx),
                "start": piece_idx * capacity,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "tokens": unflatten_strings(
                    tokens.view(np.uint8), 4 * sizes_to_offsets(lengths)
                ),
            }
        )


def _pack_shard(pieces: pa.Table, capacity: int, num_shards: int) -> pa.Table:
    pieces = pieces.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("id", "start", "tokens")),
        ]
    )
    local_ids, offsets = pack_best_fit(pieces["length"].to_pylist(), capacity)
    sequence_ids = np.array(local_ids) * num_shards + pieces["shard"].to_numpy()
    return (
        pieces.drop_columns("shard")
        .append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
    )
