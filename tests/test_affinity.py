"""Test basket counts, PageRank, connected components and the similarity join against brute force."""

from collections import Counter
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import input_file_name

from starhouse.analytics.affinity import (
    frequent_product_sets,
    product_copurchase_rank,
    product_pairs,
)
from starhouse.operators.baskets import BasketIndex
from starhouse.operators.graphs import connected_components
from starhouse.operators.similarity import find_similar_pairs
from tests.support import collect_sorted, create_df, make_order_line, write_extract


def generate_baskets(count: int) -> list[set[str]]:
    """Generate mostly small baskets, plus a few large ones that share an itemset found nowhere else."""
    rng = Random(count)
    items = [f"P{number:02}" for number in range(22)]
    baskets = [
        set(rng.sample(items, rng.choice([1, 2, 3, 5, 9]))) for _ in range(count)
    ]
    return baskets + [{"X", "Y", "Z", *rng.sample(items, 9)} for _ in range(5)]


def baskets_to_order_lines(baskets: list[set[str]]) -> list[dict]:
    return [
        make_order_line(f"SO{basket_id}", item)
        for basket_id, basket in enumerate(baskets)
        for item in sorted(basket)
    ]


# Cases: no large baskets, a few large baskets, and so many that most are split into blocks.
BASKET_SHAPES = [(60, 256), (60, 8), (200, 3)]


@pytest.mark.parametrize("count, block_size", BASKET_SHAPES)
def test_frequent_sets(spark, count, block_size):
    baskets = generate_baskets(count)
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    index = BasketIndex(
        create_df(
            spark,
            "basket int, item string",
            rows + rows[:20] + [(None, "X"), (1, None)],
        ),
        block_size,
    )
    counts = Counter(
        s
        for basket in baskets
        for size in (2, 3, 4)
        for s in combinations(sorted(basket), size)
    )
    actual = index.frequent_sets(5, 4).collect()
    assert index.count == len(baskets)
    assert sorted((tuple(items), n) for items, n in actual) == sorted(
        (s, n) for s, n in counts.items() if n >= 5
    )


@pytest.mark.parametrize("count, block_size", BASKET_SHAPES)
def test_copurchase_rank_solves_the_pagerank_equations(
    spark, tmp_path, count, block_size
):
    star = [{"HUB", f"LEAF{n}"} for n in range(9)]
    chain = [{f"C{n}", f"C{n + 1}"} for n in range(6)]
    baskets = [*generate_baskets(count), *star, *chain, {"ALONE"}]
    edge_case_lines = [
        make_order_line(None, "P01"),
        make_order_line("SO0", None),
        make_order_line("so0 ", min(baskets[0]).lower()),
    ]
    location = write_extract(
        tmp_path, crm_sales_details=baskets_to_order_lines(baskets) + edge_case_lines
    )

    items = sorted({item for basket in baskets if len(basket) > 1 for item in basket})
    incidence = np.array(
        [[item in basket for item in items] for basket in baskets], dtype=float
    )
    weights = incidence.T @ incidence * (1 - np.eye(len(items)))
    teleport = np.full(len(items), 0.15 / len(items))
    expected_scores = np.linalg.solve(
        np.eye(len(items)) - 0.85 * weights / weights.sum(0), teleport
    )

    names, neighbours, actual_scores = zip(
        *collect_sorted(product_copurchase_rank(spark, location, block_size)),
        strict=True,
    )
    assert list(names) == items
    assert list(neighbours) == list((weights > 0).sum(0))
    assert actual_scores == pytest.approx(expected_scores, rel=1e-3)
    assert sum(actual_scores) == pytest.approx(1)


def test_small_baskets_expand_to_edges_sorted_by_node_and_large_ones_remain_cliques(
    spark,
):
    baskets = [*generate_baskets(60), {f"P{number:02}" for number in range(100)}]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    index = BasketIndex(create_df(spark, "basket int, item string", rows))
    item_by_node = dict(collect_sorted(index.neighbours(), "node", "item"))
    weights = Counter(
        pair for basket in baskets[:-1] for pair in permutations(basket, 2)
    )
    assert {
        (item_by_node[src], item_by_node[dst]): weight
        for src, dst, weight in collect_sorted(index.links)
    } == weights
    assert sorted(
        item_by_node[node] for _, node in collect_sorted(index.cliques)
    ) == sorted(baskets[-1])
    num_node_file_pairs = (
        index.links.select("node", input_file_name()).distinct().count()
    )
    assert num_node_file_pairs < len({item for item, _ in weights}) + len(
        index.links.inputFiles()
    )


def test_copurchase_rank_is_empty_without_pairs(spark, tmp_path):
    assert (
        collect_sorted(
            product_copurchase_rank(
                spark, write_extract(tmp_path, crm_sales_details=[make_order_line()])
            )
        )
        == []
    )


def test_full_catalogue_order_avoids_pair_explosion(spark, tmp_path):
    catalogue = {f"P{number}" for number in range(60_000)}
    location = write_extract(
        tmp_path,
        crm_sales_details=baskets_to_order_lines(
            [catalogue] * 2 + [{"P1", "P2", "P3"}] * 3
        ),
    )
    pairs = [("P1", "P2", 5), ("P1", "P3", 5), ("P2", "P3", 5)]
    assert (
        collect_sorted(
            product_pairs(spark, location, min_orders=3),
            "product_a",
            "product_b",
            "orders_both",
        )
        == pairs
    )
    assert collect_sorted(
        frequent_product_sets(spark, location), "set_size", "order_count"
    ) == [(2, 5)] * 3 + [(3, 5)]
    assert collect_sorted(
        product_copurchase_rank(spark, location).select("neighbours").distinct()
    ) == [(59_999,)]


def test_many_overlapping_large_orders(spark, tmp_path):
    rng = Random(5)
    items = [f"P{number:05}" for number in range(40_000)]
    baskets = [
        {*rng.sample(items[8:], 300), *rng.sample(items[:8], 2)} for _ in range(200)
    ]
    location = write_extract(
        tmp_path, crm_sales_details=baskets_to_order_lines(baskets)
    )
    baskets_by_item = {}
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item.setdefault(item, set()).add(basket_id)
    frequent_items = sorted(
        item for item in baskets_by_item if len(baskets_by_item[item]) >= 5
    )
    levels = [{(item,): baskets_by_item[item] for item in frequent_items}]
    for _ in range(3):
        candidates = {
            (*s, item): basket_ids & baskets_by_item[item]
            for s, basket_ids in levels[-1].items()
            for item in frequent_items
            if item > s[-1]
        }
        levels.append(
            {
                s: basket_ids
                for s, basket_ids in candidates.items()
                if len(basket_ids) >= 5
            }
        )

    pairs = collect_sorted(
        product_pairs(spark, location), "product_a", "product_b", "orders_both"
    )
    assert pairs == sorted(
        (*pair, len(basket_ids)) for pair, basket_ids in levels[1].items()
    )
    itemsets = [
        (*s, *[None] * (4 - len(s)), len(s), len(basket_ids))
        for level in levels[1:]
        for s, basket_ids in level.items()
    ]
    assert collect_sorted(frequent_product_sets(spark, location)) == collect_sorted(
        itemsets
    )
    neighbours = [
        (item, len(set().union(*(baskets[n] for n in basket_ids))) - 1)
        for item, basket_ids in sorted(baskets_by_item.items())
    ]
    assert (
        collect_sorted(
            product_copurchase_rank(spark, location), "product_number", "neighbours"
        )
        == neighbours
    )


def test_components_of_long_chains_stars_and_cycles(spark):
    nodes = Random(3).sample(range(-500, 500), 460)
    chain = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *pairwise(cycle + cycle[:2]),
    ]
    edges += [(999, 999), (998, None)]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    ) == collect_sorted(expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize(
    "max_edits, crowd", [(2, 0), (2, 4), (2, 1000), (1, 4), (3, 1000)]
)
def test_finds_all_similar_pairs_even_in_large_blocks(spark, max_edits, crowd):
    rng = Random(4)
    names = ["".join(rng.choices("aab é𠮷", k=rng.randint(0, 9))) for _ in range(150)]
    rows = [(key, rng.choice([1, 1, 1, 2]), name) for key, name in enumerate(names)]
    rows += [(150, *rows[0][1:]), rows[1]]
    expected = {
        (block, min(a, b), max(a, b), distance)
        for (a, block, text), (b, other_block, other_text) in combinations(rows, 2)
        if a != b
        and block == other_block
        and (distance := edit_distance(text, other_text)) <= max_edits
    }
    names_df = create_df(
        spark, "id int, day int, name string", rows + [(200, None, "a"), (201, 1, None)]
    )
    assert collect_sorted(
        find_similar_pairs(names_df, "id", "day", "name", max_edits, crowd)
    ) == collect_sorted(expected)
