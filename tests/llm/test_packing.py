from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starhouse.llm.arrays import split_words
from starhouse.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from starhouse.llm.queries import (
    PACKING_TOKENIZER,
    packed_sequences,
    resolve_tokenizer_path,
)
from starhouse.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_records,
)
from tests.support import collect_sorted, get_data_folder


def compute_expected_pieces(rows, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        windows = (
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
        pieces += [
            (doc_id, start, len(window), len(ids), window.tobytes())
            for start, window in windows
        ]
    return collect_sorted(pieces)


def sequence_lengths(pieces_df) -> list[int]:
    lengths = {}
    for sequence_id, offset, length in collect_sorted(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths.get(sequence_id, 0)
        lengths[sequence_id] = offset + length
    return list(lengths.values())


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.lists(st.integers(1, size), max_size=60), st.just(size)
        )
    )
)
def test_best_fit_picks_sequence_with_least_remaining_capacity(case):
    lengths, capacity = case
    remaining = {}
    for length, sequence_id, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        best_fit = min(
            (space for space in remaining.values() if space >= length), default=capacity
        )
        assert remaining.get(sequence_id, capacity) == best_fit == capacity - offset
        remaining[sequence_id] = best_fit - length


def test_word_cache_encodes_correctly_when_full():
    cache = WordCache(
        lambda words: pa.array(
            [[*w.encode()] for w in words.to_pylist()], pa.list_(pa.int32())
        ),
        20,
    )
    for seed in (0, 1, 0, 2, 1):
        texts = [generate_text(seed, 15), "", generate_text(9, 5)]
        expected = [[*text.replace(" ", "").encode()] for text in texts]
        assert cache.encode(split_words(pa.array(texts))).to_pylist() == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_every_token_is_in_exactly_one_piece(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>x ́a   \x1c 12",
        "a " * 63,
        "a " * 64,
        generate_text(0, 30_000),
    ]
    rows = [
        *enumerate(texts),
        *((100 + n, generate_text(n, n)) for n in range(60)),
        (None, "no id"),
        *[(99, "twice")] * 2,
    ]
    pieces_df = pack_documents(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(name),
        1,
        64,
        by_word,
        shard_bytes=50_000,
    )
    assert collect_sorted(
        pieces_df, "doc_id", "start", "length", "doc_tokens", "tokens"
    ) == compute_expected_pieces(rows, name, 64)
    assert max(sequence_lengths(pieces_df)) == 64


def test_result_does_not_depend_on_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, n % 7)) for n in range(200)]
    )
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    first_df, second_df = (
        pack_documents(docs_df.repartition(n), path, 1, 32, shard_bytes=3000)
        for n in (1, 5)
    )
    assert collect_sorted(first_df) == collect_sorted(second_df)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    docs_df = create_documents_df(spark, [(1, "a " * 4), (2, "a " * 3), (3, "a")])
    pieces_df = pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 1, capacity=8
    )
    actual = collect_sorted(
        assemble_sequences(pieces_df, pad_id=300, capacity=8),
        "tokens",
        "piece_lengths",
        "padding",
    )
    assert [
        (np.frombuffer(tokens, "<u4").tolist(), *rest) for tokens, *rest in actual
    ] == [
        ([320, 320, 320, 1], [4], 0),
        ([320, 320, 320, 320, 1, 320, 1, 300], [5, 2], 1),
    ]


def test_empty_table(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
        ).count()
        == 0
    )


def test_query_packs_all_documents_with_high_utilization(spark):
    folder = get_data_folder("sf0.01")
    rows = [(row["doc_id"], row["text"]) for row in read_records(folder, "documents")]
    expected = [
        (*piece, crc32(tokens))
        for *piece, tokens in compute_expected_pieces(rows, PACKING_TOKENIZER, 2048)
    ]
    pieces_df = packed_sequences(spark, folder)
    assert (
        collect_sorted(
            pieces_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
        )
        == expected
    )
    lengths = sequence_lengths(pieces_df)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048
