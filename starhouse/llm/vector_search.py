"""Exact top-k vector search, pruned by segment statistics at several resolutions.

Split two vectors into segments of length l. Their squared distance is at least the sum, over segments,
of l times the squared differences of the means and of the standard deviations (Hwang, Han and Ahn,
"A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding"). Given both norms, this also gives an
upper bound on their inner product. Pairs are tested against the current k-th best score with
progressively shorter segments, and only the unpruned pairs are scored exactly.

Queries and candidates are both partitioned into blocks, and each task processes a tile: one query
block and one candidate block. Neither side is broadcast.
"""

from collections.abc import Iterator
from math import prod
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.types import IntegralType

from starhouse.llm.arrays import get_element_indices, find_run_starts
from starhouse.llm.tasks import configure_worker_pythonpath, store

Metric = Literal["inner_product", "euclidean"]

_QUERY_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 2048
_VALUES_PER_BATCH = 2**16
# Well above the relative error of a bound, so floating-point rounding never prunes a true neighbour.
_TOLERANCE = 1e-9


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    skip_own_id: bool = False,
    block_values: int = 2**20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, 1-based ``rank``, candidate id and ``score``.

    The score is the inner product, or the negative squared distance for ``euclidean``. It is an exact
    long if both inputs contain integers, and a double otherwise. Each block holds about ``block_values``
    vector components. Ties are broken by the smaller id, and shorter vectors are zero-padded.

    Rows with a null id, a null vector, or a null or non-finite component are ignored.
    Duplicate rows count once. The result is empty if either input is empty.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError("k must be positive, and metric inner_product or euclidean")
    sides = (queries, candidates)
    is_integer = all(
        isinstance(side.schema[vector_column].dataType.elementType, IntegralType)
        for side in sides
    )
    element_type = "long" if is_integer else "double"
    queries, candidates = (
        store(_select_valid_vectors(side, id_column, vector_column, element_type))
        for side in sides
    )
    block_counts = {
        "query_block": _count_blocks(queries, block_values),
        "candidate_block": _count_blocks(candidates, block_values),
    }

    def group_by_tile(side: DataFrame, block_column: str, other_block_column: str):
        blocked_df = side.withColumn(
            block_column, pmod(F.hash("id"), lit(block_counts[block_column]))
        )
        return blocked_df.withColumn(
            other_block_column,
            explode(sequence(lit(0), lit(block_counts[other_block_column] - 1))),
        ).groupBy(*block_counts)

    configure_worker_pythonpath(queries.sparkSession)
    grouped_queries = group_by_tile(queries, *block_counts)
    grouped_candidates = group_by_tile(candidates, *reversed(block_counts))
    matches_df = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        lambda left, right: _search_tile(left, right, k, metric, skip_own_id),
        f"query_id long, id long, score {element_type}",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked_df = matches_df.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    )
    return ranked_df.filter(col("rank") <= k)


def compute_segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return scaled segment means and standard deviations, whose inner products upper-bound those of the vectors."""
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
    )
    segments = padded.reshape(len(vectors), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, kind: str
) -> DataFrame:
    vector = col(vector_column).cast(f"array<{kind}>")
    vectors_df = rows.select(
        col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    return vectors_df.filter(
        col("id").isNotNull() & forall("vector", lambda x: (x > -np.inf) & (x < np.inf))
    )


def _count_blocks(side: DataFrame, block_values: int) -> int:
    return (side.agg(F.sum(F.size("vector") + 1)).first()[0] or 0) // block_values + 1


class _Block:
    """One side of a tile, deduplicated and sorted by id, with segment statistics from coarse to fine."""

    def __init__(self, rows: pa.Table, dimensions: int):
        self.ids, first_indices = np.unique(rows["id"].to_numpy(), return_index=True)
        list_array = rows["vector"].take(first_indices).combine_chunks()
        values = list_array.flatten().to_numpy()
        self.vectors = np.zeros((len(list_array), dimensions), values.dtype)
        self.vectors[get_element_indices(list_array.value_lengths().to_numpy())] = (
            values
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        segment_lengths = [
            2 * 4**level
            for level in reversed(range(max(dimensions.bit_length() // 2, 1)))
        ]
        self.levels = [
            compute_segment_statistics(self.vectors, length)
            for length in segment_lengths
        ]


def _search_tile(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    metric: Metric,
    skip_own_id: bool,
) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "id": pa.int64(),
            "score": query_table["vector"].type.value_type,
        }
    )
    if not len(query_table) or not len(candidate_table):
        return schema.empty_table()
    dimensions = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_table, candidate_table)
        ),
    )
    queries = _Block(query_table, dimensions)
    candidates = _Block(candidate_table, dimensions)
    max_norms = (queries.norms.max(), candidates.norms.max())
    if (
        queries.vectors.dtype.kind == "i"
        and (sum(max_norms) ** 2 if metric == "euclidean" else prod(max_norms)) >= 2**63
    ):
        raise OverflowError(
            "the scores of integer vectors this long may not fit in 64 bits"
        )
    query_batches = np.array_split(
        np.arange(len(queries.ids)), len(queries.ids) // _QUERY_BATCH_SIZE + 1
    )
    matches = [
        _search(queries, candidates, batch, k, metric, skip_own_id)
        for batch in query_batches
    ]
    query_idx, candidate_idx, scores = map(np.concatenate, zip(*matches, strict=True))
    return pa.table(
        [queries.ids[query_idx], candidates.ids[candidate_idx], scores], schema=schema
    )


def _search(
    queries: _Block,
    candidates: _Block,
    query_batch: np.ndarray,
    k: int,
    metric: Metric,
    skip_own_id: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top-k matches for a query batch as parallel arrays of query index, candidate index and score."""
    top_k = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0, queries.vectors.dtype),
    )
    thresholds = np.full(len(queries.ids), -np.inf)
    for chunk in _growing_chunks(len(candidates.ids), k + 1):
        query_idx, candidate_idx = _prune_candidates(
            queries, candidates, query_batch, chunk, thresholds[query_batch], metric
        )
        scores = _exact_scores(
            queries.vectors, candidates.vectors, query_idx, candidate_idx, metric
        )
        keep_mask = scores >= thresholds[query_idx]
        if skip_own_id:
            keep_mask &= queries.ids[query_idx] != candidates.ids[candidate_idx]
        array_pairs = zip(top_k, (query_idx, candidate_idx, scores), strict=True)
        query_idx, candidate_idx, scores = (
            np.concatenate([old, new[keep_mask]]) for old, new in array_pairs
        )
        order = np.lexsort((candidate_idx, -scores, query_idx))
        _, ranks = get_element_indices(
            np.diff(find_run_starts(query_idx[order]), append=len(order))
        )
        top_idx = order[ranks < k]
        kth_idx = order[ranks == k - 1]
        top_k = (query_idx[top_idx], candidate_idx[top_idx], scores[top_idx])
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
    return top_k


def _growing_chunks(count: int, size: int) -> Iterator[np.ndarray]:
    """Yield index chunks of increasing size, so a pruning threshold is established cheaply."""
    start = 0
    while start < count:
        yield np.arange(start, min(start + size, count))
        start = start + size
        size = min(4 * size, _CANDIDATE_BATCH_SIZE)


def _prune_candidates(
    queries: _Block,
    candidates: _Block,
    rows: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs not pruned at any resolution. Finer levels skip candidates already pruned for every query."""
    squared_norm_sums = queries.norms[rows, None] ** 2 + candidates.norms[columns] ** 2
    min_products = (
        thresholds[:, None]
        if metric == "inner_product"
        else (thresholds[:, None] + squared_norm_sums) / 2
    )
    min_products = min_products - _TOLERANCE * squared_norm_sums
    for query_level, candidate_level in zip(
        queries.levels, candidates.levels, strict=True
    ):
        pair_mask = query_level[rows] @ candidate_level[columns].T >= min_products
        if not (candidate_mask := pair_mask.any(axis=0)).all():
            columns = columns[candidate_mask]
            min_products = min_products[:, candidate_mask]
            pair_mask = pair_mask[:, candidate_mask]
    row_idx, column_idx = np.nonzero(pair_mask)
    return rows[row_idx], columns[column_idx]


def _exact_scores(
    queries: np.ndarray,
    candidates: np.ndarray,
    query: np.ndarray,
    candidate: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    scores = np.empty(len(query), queries.dtype)
    batch_size = _VALUES_PER_BATCH // queries.shape[1] + 1
    for start in range(0, len(query), batch_size):
        batch = slice(start, start + batch_size)
        left = queries.take(query[batch], axis=0)
        right = candidates.take(candidate[batch], axis=0)
        if metric == "euclidean":
            left, right = left - right, right - left
        scores[batch] = np.einsum("ij,ij->i", left, right)
    return scores
