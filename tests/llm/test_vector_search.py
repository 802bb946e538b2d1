import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm import vector_search
from starhouse.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from starhouse.llm.vector_search import compute_segment_statistics, search_top_k
from tests.llm.support import assert_same_as_sql, with_conflicting_columns
from tests.support import collect_sorted, get_data_folder


def vectors(spark, rows, element_type=pa.int64()):
    ids = pa.array([row[0] for row in rows], pa.int64())
    values = pa.array([row[1] for row in rows], pa.list_(element_type))
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"vec_id": ids, "embedding": values}))
    )


def test_bounds_tighten_from_coarse_to_fine():
    values = np.random.default_rng(0).normal(size=(50, 37))
    products = [
        statistics @ statistics.T
        for statistics in (compute_segment_statistics(values, n) for n in (32, 8, 2, 1))
    ]
    assert all(
        (coarse >= fine - 1e-9).all()
        for coarse, fine in zip(products, products[1:], strict=False)
    )
    assert np.allclose(products[-1], values @ values.T)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_matches_brute_force_across_blocks_and_ties(spark, metric):
    values = np.random.default_rng(1).integers(-3, 4, (600, 13))
    values[::3], values[7] = values[0], 0
    rows = list(enumerate(values.tolist()))
    expected = []
    for query_id in range(0, 600, 7):
        scores = (
            values @ values[query_id]
            if metric == "inner_product"
            else -((values - values[query_id]) ** 2).sum(axis=1)
        )
        top_ids = sorted(set(range(600)) - {query_id}, key=lambda n: (-scores[n], n))[
            :5
        ]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    result_df = search_top_k(
        vectors(spark, rows[::7]),
        vectors(spark, rows),
        5,
        metric,
        skip_own_id=True,
        block_values=900,
    )
    assert collect_sorted(result_df) == expected


def test_pruning_skips_most_exact_scoring_for_smooth_vectors(monkeypatch):
    random_walks = np.random.default_rng(2).normal(size=(5000, 64)).cumsum(axis=1)
    table = pa.table({"id": range(5000), "vector": random_walks.tolist()})
    scored_counts = []
    original_exact_scores = vector_search._exact_scores
    monkeypatch.setattr(
        vector_search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[2]))
        or original_exact_scores(*args),
    )
    vector_search._search_tile(table.slice(0, 50), table, 5, "euclidean", True)
    assert sum(scored_counts) < 0.05 * 50 * 5000


def test_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (4, None),
        (5, [None, 9.0]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
    ]
    vectors_df = vectors(
        spark,
        [(1, [1.0, 2.0]), (2, [0.5]), (2, [0.5]), (3, []), *invalid_rows],
        pa.float32(),
    )
    expected = [
        (1, 1, 2, 0.5),
        (1, 2, 3, 0),
        (2, 1, 1, 0.5),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert (
        collect_sorted(search_top_k(vectors_df, vectors_df, 5, skip_own_id=True))
        == expected
    )


def test_empty_queries_or_corpus(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1])])
    assert (
        search_top_k(empty_df, single_row_df, 3).count()
        == search_top_k(single_row_df, empty_df, 3).count()
        == 0
    )


def test_query_matches_sql(spark):
    folder = get_data_folder("sf0.1")
    assert_same_as_sql(
        nearest_embeddings(spark, folder), NEAREST_EMBEDDINGS_SQL, folder, "embeddings"
    )
