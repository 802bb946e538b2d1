from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm.arrays import sizes_to_offsets
from starhouse.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from starhouse.llm.partenum import PartEnum, compute_shingle_sets
from starhouse.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_as_sql,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted, get_data_folder


def brute_force_jaccard_clusters(
    rows: list[tuple[int, str | None]], width: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
        } - {()}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([50, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_similarity_threshold_share_a_signature(
    overlap, threshold_pct, split_ratio, seed
):
    num_differences = overlap * 100 // threshold_pct - overlap
    elements = np.random.default_rng(seed).integers(
        0, 2**64, overlap + num_differences, np.uint64
    )
    num_left_only = int(num_differences * split_ratio)
    left = elements[: overlap + num_left_only]
    right = elements[num_left_only:]
    scheme = PartEnum(Fraction(threshold_pct, 100), common=elements[::3])
    signatures, offsets = scheme.signatures(
        np.concatenate([left, right]), sizes_to_offsets([len(left), len(right)])
    )
    assert set(signatures[: offsets[1]]) & set(signatures[offsets[1] :])


def test_common_passage_generates_few_candidate_pairs():
    passage = generate_text(0, 60)
    texts = pa.array(
        [f"{generate_text(seed, 120)} {passage}" for seed in range(1, 501)]
    )
    scheme = PartEnum(
        Fraction(4, 5), common=compute_shingle_sets(pa.array([passage]), 5)[0]
    )
    signatures, _ = scheme.signatures(*compute_shingle_sets(texts, 5))
    assert max(Counter(signatures).values()) <= 5


@pytest.mark.parametrize(
    ("width", "percent", "block_size"), [(3, 90, 1000), (5, 80, 8)]
)
def test_matches_brute_force(spark, width, percent, block_size):
    base_text = generate_text(0, 150)
    long_text = generate_text(1, 60_000)
    edit_chain = [generate_text(2, 100)]
    for seed in range(30):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "one two",
        "One\tTWO",
        base_text.upper(),
        long_text,
        replace_random_words(long_text, 0, 200),
    ]
    texts += [
        *edit_chain,
        *[base_text] * 40,
        *(replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(150)),
    ]
    texts += [" ".join(base_text.split()[:size]) for size in range(1, 30)]
    rows = [(211 * n % 503 - 100, text) for n, text in enumerate(texts)]
    clusters_df = find_near_duplicates(
        create_documents_df(spark, rows), width, percent / 100, block_size
    )
    assert collect_sorted(clusters_df) == brute_force_jaccard_clusters(
        rows, width, percent
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(0, 100)
    near_duplicate = replace_random_words(text, 0, 1)
    docs = create_documents_df(
        spark,
        [
            (None, text),
            (2, text),
            (2, text),
            (3, near_duplicate),
            (3, near_duplicate),
            (4, None),
            (5, ""),
        ],
    )
    expected = [(None, None), (2, 2), (2, 2), (3, 2), (3, 2), (4, 4), (5, 5)]
    assert (
        collect_sorted(find_near_duplicates(docs), "doc_id", "component_id") == expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (2,),
        (4,),
        (5,),
    ]


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_sql(spark):
    folder = get_data_folder("sf0.01")
    assert_same_as_sql(
        near_duplicate_groups(spark, folder),
        NEAR_DUPLICATE_GROUPS_SQL,
        folder,
        "documents",
    )
