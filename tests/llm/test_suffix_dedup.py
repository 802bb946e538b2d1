from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import suffix_dedup
from starhouse.llm.hashing import GOLDEN_GAMMA, HashedText
from starhouse.llm.queries import repeated_passages
from starhouse.llm.suffix_dedup import remove_duplicate_substrings
from starhouse.llm.suffix_sort import common_prefix_lengths, sort_suffixes
from starhouse.llm.tasks import select_id_and_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_records,
)
from tests.support import collect_sorted, get_data_folder


def brute_force_dedup(rows: list[tuple[int, str | None]], length: int) -> list[tuple]:
    seen_windows, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        spans = []
        for start in (
            start for start, window in enumerate(windows) if window in seen_windows
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start,
                    start + length,
                )
            )
        seen_windows.update(windows)
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        deduplicated = b"".join(
            data[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        results.append((doc_id, len(data), spans, deduplicated))
    return results


@settings(max_examples=200, deadline=None)
@given(
    st.text("ab", min_size=12, max_size=90),
    st.integers(1, 12),
    st.integers(0, 40),
    st.sampled_from([1, GOLDEN_GAMMA]),
)
def test_suffixes_are_sorted_despite_hash_collisions(
    text, depth, split_index, hash_base
):
    count = len(text) - depth + 1
    groups = [range(min(split_index, count)), range(min(split_index, count), count)]
    hashed = HashedText(np.frombuffer(text.encode(), np.uint8), hash_base)
    sizes = np.array([*map(len, groups)])
    order, equals_previous = sort_suffixes(
        hashed, np.arange(count), np.full(count, depth), sizes
    )
    expected = [
        sorted(text[start : start + depth] for start in group) for group in groups
    ]
    assert [text[start : start + depth] for start in order] == expected[0] + expected[1]
    assert list(equals_previous) == [
        n > 0 and group[n] == group[n - 1]
        for group in expected
        for n in range(len(group))
    ]


def test_common_prefix_stops_at_first_mismatch_or_max_depth():
    text = HashedText(np.frombuffer(b"abcabcabx", np.uint8))
    assert list(
        common_prefix_lengths(
            text, np.array([0, 0, 0]), np.array([3, 3, 1]), np.array([6, 4, 3])
        )
    ) == [5, 4, 0]


@pytest.mark.parametrize(("length", "passes"), [(1, 3), (7, 2), (50, 1), (50, 3)])
def test_matches_brute_force(spark, length, passes):
    base = generate_text(0, 400)
    passage = generate_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        "ab" * 500,
        "ba" * 30,
        "é" * 40,
        "xé" + "é" * 30,
        "a" * 70,
        passage * 3,
    ]
    texts += [replace_random_words(base, seed, 8) for seed in range(20)] + [
        f"{generate_text(n, 9)}{passage[n:]}" for n in range(2, 40)
    ]
    texts += [f"<{base[100 : 100 + size]}>" for size in (49, 50, 51)] + [
        base[200:230],
        base[230:260],
    ]
    rows = [(37 * n % 101 - 50, text) for n, text in enumerate(texts)]
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), length, bucket_bytes=5000, passes=passes
    )
    assert collect_sorted(result_df) == brute_force_dedup(rows, length)


def test_text_longer_than_a_chunk(spark):
    long_text = np.random.default_rng(0).bytes(2_200_000).hex()
    start = suffix_dedup._CHUNK_BYTES - 25
    result_df = remove_duplicate_substrings(
        create_documents_df(
            spark,
            [(1, long_text[start : start + 50]), (2, long_text), (3, long_text[-60:])],
        )
    )
    assert collect_sorted(result_df, "doc_id", "removed") == [
        (1, []),
        (2, [(start, start + 50)]),
        (3, [(0, 60)]),
    ]


def test_chunks_cover_every_window_exactly_once(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_CHUNK_BYTES", 100)
    texts = [generate_text(0, 200), "", "short", generate_text(1, 30)]
    chunks = suffix_dedup._iter_fragments(
        [pa.record_batch({"id": range(4), "text": texts})], 50
    )
    window_batches = [chunk.divided(50, 1) for chunk in chunks]
    actual = [
        position
        for batch in window_batches
        for position in zip(batch.owner, batch.offset, strict=True)
    ]
    assert actual == [
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 49)
    ]


def test_skewed_anchor_windows_are_balanced_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SAMPLED_SHARE", 0.2)
    rows = [
        (
            n,
            f"{generate_text(n, 4)} a line that stands in every document {generate_text(-n - 9000, 4)}",
        )
        for n in range(3000)
    ]
    docs_df = create_documents_df(spark, rows)
    bucket_bytes = 4000
    assert collect_sorted(
        remove_duplicate_substrings(docs_df, bucket_bytes=bucket_bytes)
    ) == brute_force_dedup(rows, 50)

    common_anchors = suffix_dedup._find_common_anchors(
        select_id_and_text(docs_df, "doc_id", "text"), 50, bucket_bytes
    )
    batch = pa.record_batch(list(zip(*rows, strict=True)), ["id", "text"])
    (partitioned,) = suffix_dedup._partition_fragments(
        [batch], 50, 32, common_anchors, passes=1, turn=0
    )
    sizes = [len(payload) for payload in partitioned["text"].drop_null().to_pylist()]
    assert max(sizes) < 2 * np.mean(sizes)


def test_duplicate_rows_and_null_ids(spark):
    text = generate_text(0, 20)
    result_df = remove_duplicate_substrings(
        create_documents_df(
            spark, [(None, text), (1, text), (1, text), (2, text), (2, text)]
        )
    )
    text_bytes = text.encode()
    assert collect_sorted(result_df, "doc_id", "kept") == [
        (None, text_bytes),
        (1, text_bytes),
        (1, text_bytes),
        (2, b""),
        (2, b""),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(n, "short") for n in range(100)]])
def test_no_text_reaches_min_match_length(spark, rows):
    assert collect_sorted(
        remove_duplicate_substrings(create_documents_df(spark, rows))
    ) == brute_force_dedup(rows, 50)


def test_query_matches_brute_force(spark):
    folder = get_data_folder("sf0.01")
    rows = [(row["doc_id"], row["text"]) for row in read_records(folder, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(rows, 50)
    ]
    assert collect_sorted(repeated_passages(spark, folder)) == expected
