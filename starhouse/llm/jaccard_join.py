"""Cluster near-duplicate texts by the Jaccard similarity of their word shingles, with no false negatives.

1. Texts with identical shingle sets are represented by their smallest id.
2. Each set gets PartEnum signatures (see ``partenum``). The smallest id per signature is its leader, and
   the sets with the same leader form a *candidate group*, so every similar pair shares a group.
3. Each task compares the sets in a group and emits only a spanning forest of their similarity graph.
4. Large groups are split into blocks, with a few *representatives* replicated to every block. This
   connects a large cluster of near-duplicates in linear time. Only members outside the group's largest
   component are then compared across blocks.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starhouse.llm.arrays import get_element_indices, build_list_array, split_batches
from starhouse.llm.partenum import PartEnum, compute_shingle_sets
from starhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    split_by_ids,
    store,
)
from starhouse.operators.graphs import connected_components
from starhouse.operators.joins import join_lookup

_BATCH_BYTES = 2**20
_BLOCK_SHINGLES = 500_000
_MATRIX_CELLS = 2**22
_NUM_REPRESENTATIVES = 16
# These sampling settings only affect which signatures are used; they cannot change the result.
_SAMPLED_SHARE = 0.02
_MIN_SAMPLE_FREQUENCY = 3
_MAX_COMMON_SHINGLES = 500_000


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_size: int = 1000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Its shingles are its distinct n-grams of
    ``width`` words, as 64-bit hashes; a shorter text has a single shingle of all its words. Two texts
    match when their Jaccard similarity is greater than or equal to ``threshold``. Each task compares
    at most two blocks of about ``block_size`` sets.

    Null or blank text has no shingles and matches nothing. Rows with the same id belong to the same
    component. A row with a null id matches nothing and has a null component. Empty input returns
    no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    texts = select_id_and_text(docs, id_column, text_column)
    scheme = PartEnum(
        Fraction(threshold).limit_denominator(10_000),
        _find_common_shingles(texts, width),
    )
    signature_fn = partial(_compute_signatures, width=width, scheme=scheme)
    sets = store(
        map_batches(
            texts,
            signature_fn,
            "id long, n_shingles long, digest binary, signatures array<long>",
        )
    )

    valid_sets = sets.filter("id IS NOT NULL AND n_shingles > 0")
    duplicates = _find_duplicate_sets(valid_sets.select("id", "digest"))
    members = _build_candidate_groups(
        join_lookup(valid_sets.select("id", "signatures"), duplicates, "id").filter(
            "original IS NULL"
        )
    )
    load = F.size("shingles") + _BLOCK_SHINGLES // block_size
    candidate_texts, _ = split_by_ids(texts, "id", members.select("id"))
    shingles = store(_compute_shingles(candidate_texts, width).withColumn("load", load))
    components = _find_components(members, shingles, scheme.threshold)

    nodes = join_lookup(sets.select("id", "n_shingles"), duplicates, "id").withColumn(
        "node", coalesce("original", "id")
    )
    return _relabel(nodes, components).select(
        col("id").alias(id_column), "n_shingles", col("node").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, with all its columns.

    Rows with no words or a null id are always kept, as are repeated occurrences of a kept row.
    """
    clusters = find_near_duplicates(
        docs, width, threshold, id_column=id_column, text_column=text_column
    )
    _, deduplicated = split_by_ids(
        docs,
        id_column,
        clusters.filter(col(id_column) != col("component_id")).select(id_column),
    )
    return deduplicated


def _compute_shingles(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _BATCH_BYTES):
            shingles, offsets = compute_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "shingles": build_list_array(shingles.view(np.int64), offsets),
                }
            )

    return map_batches(texts, shingle_batches, "id long, shingles array<long>")


def _find_common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    sampled = _compute_shingles(texts.sample(_SAMPLED_SHARE, seed=0), width).select(
        explode("shingles").alias("shingle")
    )
    counts = (
        sampled.groupBy("shingle").count().filter(col("count") >= _MIN_SAMPLE_FREQUENCY)
    )
    most_common = (
        counts.orderBy(desc("count")).limit(_MAX_COMMON_SHINGLES).select("shingle")
    )
    return np.array([row.shingle for row in most_common.collect()], np.int64).view(
        np.uint64
    )


def _compute_signatures(batches: Batches, width: int, scheme: PartEnum) -> Batches:
    for batch in split_batches(batches, _BATCH_BYTES):
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        signatures, signature_offsets = scheme.signatures(shingles, offsets)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                "signatures": build_list_array(
                    signatures.view(np.int64), signature_offsets
                ),
            }
        )


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return each ``id`` whose shingle set duplicates that of a smaller id, with the smallest as ``original``."""
    groups = sets.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    matched = join_lookup(sets, groups.filter("original < last").drop("last"), "digest")
    return store(
        matched.filter("original < id")
        .groupBy("id")
        .agg(F.min("original").alias("original"))
    )


def _build_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return a (``leader``, ``id``) row for every member of each candidate group, including the leader."""
    signatures = sets.select("id", explode("signatures").alias("signature"))
    signature_counts = signatures.groupBy("signature").agg(
        F.min("id").alias("leader"), count("*").alias("uses")
    )
    leaders = store(signature_counts.filter("uses > 1").drop("uses"))
    return store(
        signatures.join(leaders, "signature").select("leader", "id").distinct()
    )


def _find_components(
    members: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a match."""

    def find_edges(assignments: DataFrame) -> DataFrame:
        with_shingles = assignments.select("leader", "tile", "id", "node").join(
            shingles.drop("load"), "id"
        )
        tiles = with_shingles.groupBy("leader", "tile")
        return store(
            tiles.applyInArrow(
                lambda tile: _find_spanning_edges(tile, threshold),
                "first long, second long",
            )
        )

    members = members.join(shingles.select("id", "load"), "id").withColumn(
        "node", col("id")
    )
    group_sizes = members.groupBy("leader").agg(
        _count_blocks(lit(True)).alias("blocks"), count("*").alias("size")
    )
    large_groups = store(group_sizes.filter("blocks > 1"))
    is_representative = pmod(xxhash64("id", "leader"), col("size")) < least(
        lit(_NUM_REPRESENTATIVES), expr("size div blocks")
    )
    assigned_block = array(pmod(xxhash64("id"), coalesce("blocks", lit(1))))
    blocks = when(is_representative, sequence(lit(0), col("blocks") - 1)).otherwise(
        assigned_block
    )
    components = connected_components(
        find_edges(
            join_lookup(members, large_groups, "leader").withColumn(
                "tile", explode(blocks)
            )
        )
    )
    if large_groups.isEmpty():
        return components

    cross_edges = find_edges(
        _assign_cross_block_tiles(
            store(
                _relabel(members.join(large_groups, "leader", "left_semi"), components)
            )
        )
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(components.union(cross_edges))
    )


def _assign_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Assign a ``tile`` to each pair of blocks, skipping pairs within the candidate group's largest component."""
    component_loads = members.groupBy("leader", "node").agg(F.sum("load").alias("load"))
    largest = component_loads.groupBy("leader").agg(
        F.max(struct("load", "node"))["node"].alias("largest")
    )
    members = store(join_lookup(members, largest, "leader"))
    is_outside = col("node") != col("largest")
    block_counts = members.groupBy("leader").agg(
        _count_blocks(is_outside).alias("outer"),
        _count_blocks(~is_outside).alias("inner"),
    )

    n_outer = col("outer")
    n_inner = col("inner")
    id_hash = xxhash64("id")
    block = when(is_outside, pmod(id_hash, n_outer)).otherwise(
        n_outer + pmod(id_hash, n_inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    replicated = (
        join_lookup(members, block_counts, "leader")
        .filter(n_outer > 0)
        .withColumn("partner", explode(paired_blocks))
    )
    return replicated.withColumn(
        "tile",
        least(block, "partner") * (n_outer + n_inner) + greatest(block, "partner"),
    )


def _count_blocks(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members matching ``condition``."""
    total_load = F.sum(when(condition, col("load")).otherwise(0))
    return least(ceil(total_load / _BLOCK_SHINGLES), count_if(condition))


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        join_lookup(df, components, "node")
        .withColumn("node", coalesce("component", "node"))
        .drop("component")
    )


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a forest with the same connectivity as the tile's similar pairs, using fewer edges than there are sets."""
    row_indices, adjacency = _find_similar_pairs(
        tile["shingles"].combine_chunks(), threshold
    )
    root = np.full(len(row_indices), -1)
    for start in range(len(row_indices)):
        frontier = [start] if root[start] < 0 else []
        while len(frontier):
            root[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (root < 0))
    nodes = tile["node"].to_numpy()[row_indices]
    is_edge = nodes != nodes[root]
    return pa.table({"first": nodes[root][is_edge], "second": nodes[is_edge]})


def _find_similar_pairs(
    sets: pa.Array, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of sets with enough shared shingles to possibly match, and their adjacency matrix."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    row, _ = get_element_indices(sizes)
    _, column, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[column] > 1
    is_candidate = (
        np.bincount(row[is_shared], minlength=len(sizes)) * threshold.denominator
        >= sizes * threshold.numerator
    )
    mask = is_shared & is_candidate[row]
    row = (np.cumsum(is_candidate) - 1)[row[mask]]
    column = (np.cumsum(counts > 1) - 1)[column[mask]]

    sizes = sizes[is_candidate]
    num_columns = int(column.max(initial=-1)) + 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    chunk_size = _MATRIX_CELLS // max(len(sizes), 1)
    for i in range(0, num_columns, chunk_size):
        in_chunk = (i <= column) & (column < i + chunk_size)
        incidence = np.zeros((len(sizes), min(chunk_size, num_columns - i)), np.float32)
        incidence[row[in_chunk], column[in_chunk] - i] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    adjacency = np.empty(overlaps.shape, bool)
    for i, size in enumerate(sizes):
        overlap = overlaps[i].astype(np.int64)
        adjacency[i] = (
            overlap * threshold.denominator
            >= (size + sizes - overlap) * threshold.numerator
        )
    return np.flatnonzero(is_candidate), adjacency
