from hashlib import sha256

import pytest

from starhouse.llm import exact_dedup
from starhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    normalize_case_and_whitespace,
)
from starhouse.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_same_as_sql,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted, get_data_folder


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_groups_spanning_range_partitions_match_brute_force(spark, keep, best):
    prefix = generate_text(0, 100)
    long_text = generate_text(1, 100_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, long_text, long_text + "."]
    texts += [["hot", prefix, f"{prefix} {n % 200}"][n % 3] for n in range(3000)]
    rows = list(enumerate(texts, start=-5))
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = [
        (
            doc_id,
            best(ids),
            len(ids),
            doc_id == best(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert collect_sorted(
        find_exact_duplicates(create_documents_df(spark, rows), keep=keep)
    ) == collect_sorted(expected)


def test_hot_key_is_spread_across_range_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "binary(if(id % 3 = 0, 'hot', string(id))) AS content"
    )
    partitioned_df = exact_dedup._assign_ranges(skewed_df)
    assert (
        max(size for _, size in collect_sorted(partitioned_df.groupBy("range").count()))
        < 1500
    )
    assert_no_python_udfs(partitioned_df)


def test_matches_duplicates_on_normalized_text(spark):
    docs = create_documents_df(
        spark, [(3, "One  two"), (2, " one\nTWO "), (1, "onetwo")]
    )
    assert collect_sorted(
        find_exact_duplicates(docs, normalize_case_and_whitespace), "doc_id", "keep_id"
    ) == [(1, 1), (2, 2), (3, 2)]


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = create_documents_df(
        spark,
        [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (1, "c"), (2, None), (3, "")],
    )
    duplicate_group_df = find_exact_duplicates(docs).filter("group_size = 3")
    assert collect_sorted(duplicate_group_df, "doc_id", "keep_id", "kept") == [
        (None, 1, False),
        (1, 1, False),
        (1, 1, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "b"),
        (1, "a"),
        (1, "c"),
        (2, None),
    ]


def test_empty_table(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_sql(spark):
    folder = get_data_folder("sf0.1")
    assert_same_as_sql(
        exact_duplicates(spark, folder), EXACT_DUPLICATES_SQL, folder, "documents"
    )
