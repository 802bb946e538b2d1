"""Exact co-occurrence counts over baskets of any size.

Three optimisations limit pair explosion and task skew from large baskets:

* An itemset with support n can be generated from the smallest basket containing it. Each item is
  therefore excluded from pairing in its n - 1 largest baskets (the ``spared`` column), which are only
  probed for candidates generated from other baskets.
* The remaining items of a basket larger than ``block_size`` are split into blocks, and each pair of
  blocks gets its own join key.
* The item graph enumerates edges only for the smallest baskets, a few per row on average. Neighbours in
  the others are counted with bitmaps, 64 items per row, and only if outside the item's largest basket.
"""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from starhouse.functions import all_not_null
from starhouse.operators.joins import (
    Lookup,
    join_lookup,
    join_lookups,
    repartition_by_keys,
    estimate_num_partitions,
)
from starhouse.operators.ranking import add_surrogate_keys
from starhouse.sources.scratch import materialize

BLOCK_SIZE = 256
# Maximum ratio of enumerated graph edges to input rows.
_PAIRS_PER_ROW = 8


class BasketIndex:
    """Co-occurrence index over the distinct, non-null (``basket``, ``item``) rows of a table.

    ``count`` is the number of baskets, ``members`` holds the rows with their basket's ``size``, and
    ``items`` holds each ``item`` with its number of ``baskets``. Together, ``links`` and ``cliques`` form
    the item co-occurrence graph, in which each item has a numeric ``node`` id.
    """

    def __init__(self, rows: DataFrame, block_size: int = BLOCK_SIZE):
        self._block_size = block_size
        self._rows = materialize(
            rows.select("basket", "item")
            .filter(all_not_null("basket", "item"))
            .distinct()
        )
        self._sizes = materialize(self._rows.groupBy("basket").count())
        self.count, max_basket_size = self._sizes.agg(
            count("*"), F.max("count")
        ).first()
        self._has_large = (max_basket_size or 0) > block_size
        self.items = materialize(
            self._rows.groupBy("item").agg(count("*").alias("baskets"))
        )

    @cached_property
    def members(self) -> DataFrame:
        return materialize(
            join_lookup(
                self._rows, self._sizes.withColumnRenamed("count", "size"), "basket"
            )
        )

    @cached_property
    def links(self) -> DataFrame:
        """Edges (``node``, ``mate``) in both directions, with the number of shared small baskets as ``weight``.

        Edges are stored sorted by node, so partial aggregation does most of a per-node sum before the shuffle.
        """
        basket_items_df, (_, pair_count) = self._rows, self._pairing
        small_baskets_df = join_lookup(
            self._marked.filter("size IS NULL"),
            self._nodes.select("item", "node"),
            "item",
            basket_items_df,
        )
        return materialize(
            small_baskets_df.repartition(
                estimate_num_partitions(basket_items_df, basket_items_df.count()),
                "basket",
            )
            .groupBy("basket")
            .agg(collect_list("node").alias("nodes"))
            .select(explode("nodes").alias("node"), "nodes")
            .select("node", explode("nodes").alias("mate"))
            .filter("node != mate")
            .repartitionByRange(
                estimate_num_partitions(basket_items_df, pair_count), "node", "mate"
            )
            .groupBy("node", "mate")
            .agg(count("*").alias("weight"))
            .sortWithinPartitions("node", "mate")
        )

    @property
    def cliques(self) -> DataFrame:
        """The baskets excluded from ``links``, as (``clique``, ``node``) rows."""
        return self._unpaired.selectExpr("basket AS clique", "node")

    def frequent_sets(self, min_support_count: int, max_size: int) -> DataFrame:
        """Return all itemsets of 2 to ``max_size`` sorted ``items`` in at least ``min_support_count`` ``baskets``.

        Itemsets grow one item at a time, as in Apriori: within a basket, two frequent itemsets that
        differ only in their last item are joined into a candidate.
        """
        members_df = join_lookup(self.members, self.items, "item").filter(
            col("baskets") >= min_support_count
        )
        large_members_df = members_df.filter(col("size") > self._block_size)
        size_rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("size"), "basket")
        )
        excluded_df = large_members_df.withColumn("place", size_rank).filter(
            col("place") < min_support_count
        )
        occurrences_df = (
            join_lookup(
                members_df,
                excluded_df.groupBy("item").agg(collect_list("basket").alias("spared")),
                "item",
                self.members,
            )
            .selectExpr(
                "basket", "item AS item_1", "coalesce(spared, array()) AS spared"
            )
            .filter("NOT array_contains(spared, basket)")
        )
        group_sizes_df, level_dfs = self._sizes, []
        for size in range(2, max_size + 1):
            *prefix_columns, last_column, new_column = item_columns = [
                f"item_{position}" for position in range(1, size + 1)
            ]
            candidates_df = self._pairs(
                occurrences_df, ["basket", *prefix_columns], last_column, group_sizes_df
            ).selectExpr(
                *(f"first.{name}" for name in ("basket", *prefix_columns, last_column)),
                f"second.{last_column} AS {new_column}",
                "array_union(first.spared, second.spared) AS spared",
            )
            candidate_counts_df = candidates_df.groupBy(
                *item_columns, sort_array("spared").alias("spared")
            ).count()
            frequent_df = materialize(
                self._with_support(candidate_counts_df, item_columns).filter(
                    col("baskets") >= min_support_count
                )
            )
            level_dfs.append(
                frequent_df.select(array(*item_columns).alias("items"), "baskets")
            )
            if size < max_size:
                occurrences_df = materialize(
                    join_lookup(candidates_df, frequent_df, item_columns)
                    .filter(all_not_null("baskets"))
                    .drop("baskets")
                )
                group_sizes_df = occurrences_df.groupBy(
                    "basket", *prefix_columns, last_column
                ).count()
        return reduce(DataFrame.union, level_dfs)

    def neighbours(self) -> DataFrame:
        """Return each ``item`` that shares a basket, with its number of distinct ``neighbours`` and its ``node`` id."""
        nodes_df = self._nodes
        # Items with a null ``home`` get the lowest ids, and two items can share a clique only if both have a ``home``.
        may_share_clique = (
            least("node", "mate") > nodes_df.filter("home IS NULL").count()
        )
        partial_counts_df = nodes_df.select("node", "neighbours").union(
            self.links.filter(~may_share_clique).select("node", lit(1))
        )
        if not self._unpaired.isEmpty():
            partial_counts_df = partial_counts_df.union(
                self._met_away(self.links.filter(may_share_clique))
            )
        degrees_df = (
            partial_counts_df.groupBy("node")
            .agg(F.sum("neighbours").alias("neighbours"))
            .filter("neighbours > 0")
        )
        return (
            nodes_df.select("item", "node")
            .join(degrees_df, "node")
            .select("item", "neighbours", "node")
        )

    @cached_property
    def _pairing(self) -> tuple[int, int]:
        """The maximum basket size that is expanded into pairs, and the resulting pair count."""
        size_histogram_df = (
            self._sizes.filter(col("count") <= self._block_size)
            .groupBy("count")
            .agg(count("*"))
        )
        max_pairs = _PAIRS_PER_ROW * self._rows.count()
        max_basket_size = 1
        pair_count = 0
        for size, basket_count in sorted(size_histogram_df.collect()):
            next_pair_count = pair_count + basket_count * size * (size - 1)
            if next_pair_count > max_pairs:
                break
            max_basket_size = size
            pair_count = next_pair_count
        return max_basket_size, pair_count

    @cached_property
    def _marked(self) -> DataFrame:
        """All rows, with a non-null ``size`` only if their basket is too large to expand into pairs."""
        large_baskets_df = materialize(
            self._sizes.filter(col("count") > self._pairing[0])
        )
        return join_lookup(
            self._rows, large_baskets_df.withColumnRenamed("count", "size"), "basket"
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        """Each ``item`` with its ``node`` id, largest clique (``home``) and number of ``neighbours`` in that clique."""
        clique_members_df = self._marked.filter(all_not_null("size"))
        largest_clique_df = clique_members_df.groupBy("item").agg(
            F.max(struct("size", "basket")).alias("largest")
        )
        items_df = self.items.join(largest_clique_df, "item", "left").selectExpr(
            "item",
            "largest.basket AS home",
            "coalesce(largest.size - 1, 0) AS neighbours",
        )
        # Assigning ids in order of largest clique packs each such clique into few bitmap words.
        return add_surrogate_keys(items_df, ["home", "item"], "node")

    @cached_property
    def _unpaired(self) -> DataFrame:
        members_df = join_lookup(
            self._marked.filter(all_not_null("size")), self._nodes, "item"
        )
        return materialize(members_df.select("basket", "node", "home"))

    def _met_away(self, edges_df: DataFrame) -> DataFrame:
        """Return partial counts per ``node`` of neighbours outside its largest clique, via cliques or ``edges_df``."""

        def build_bitmap_exprs(node_column: str) -> list[str]:
            return [
                f"{node_column} div 64 AS word",
                f"shiftleft(1L, int({node_column} % 64)) AS bits",
            ]

        def exclude_largest_clique(bitmaps_df: DataFrame) -> DataFrame:
            joined_df = join_lookup(
                materialize(bitmaps_df),
                clique_bitmaps_df.toDF("home", "word", "at_home"),
                ["home", "word"],
            )
            return (
                joined_df.withColumn("bits", expr("bits & ~coalesce(at_home, 0)"))
                .filter("bits != 0")
                .drop("at_home")
            )

        members_df = self._unpaired
        bitmap_union = bit_or("bits").alias("bits")
        clique_bitmaps_df = materialize(
            members_df.selectExpr("basket", *build_bitmap_exprs("node"))
            .groupBy("basket", "word")
            .agg(bitmap_union)
        )
        other_cliques_df = members_df.filter("basket != home")
        other_bitmaps_df = join_lookup(
            materialize(other_cliques_df.select("home", "basket").distinct()),
            clique_bitmaps_df,
            "basket",
        )
        clique_neighbours_df = join_lookup(
            other_cliques_df,
            exclude_largest_clique(other_bitmaps_df),
            ["home", "basket"],
        ).drop("basket")
        edge_neighbours_df = join_lookup(
            edges_df, self._nodes.select("node", "home"), "node"
        ).selectExpr("node", "home", *build_bitmap_exprs("mate"))
        neighbours_df = (
            clique_neighbours_df.unionByName(exclude_largest_clique(edge_neighbours_df))
            .groupBy("node", "word")
            .agg(bitmap_union)
        )
        return neighbours_df.select("node", bit_count("bits"))

    def _with_support(
        self, candidate_counts_df: DataFrame, item_columns: list[str]
    ) -> DataFrame:
        """Compute each itemset's support as ``baskets``: its ``count`` plus the excluded baskets containing it."""
        if not self._has_large:
            return candidate_counts_df.select(
                *item_columns, col("count").alias("baskets")
            )
        candidate_counts_df = materialize(candidate_counts_df)
        large_members_df = self.members.filter(col("size") > self._block_size)
        membership_lookups = [
            Lookup(
                large_members_df.toDF("basket", name, f"has_{name}"), ["basket", name]
            )
            for name in item_columns
        ]
        matched_df = join_lookups(
            candidate_counts_df.select(
                *item_columns, explode("spared").alias("basket")
            ),
            membership_lookups,
        ).dropna()
        counts_df = candidate_counts_df.select(*item_columns, "count").union(
            matched_df.select(*item_columns, lit(1))
        )
        return counts_df.groupBy(item_columns).agg(F.sum("count").alias("baskets"))

    def _pairs(
        self,
        members_df: DataFrame,
        group_columns: Sequence[str],
        key: str,
        group_sizes_df: DataFrame,
    ) -> DataFrame:
        """Self-join each group into pairs aliased ``first`` and ``second``, where ``first`` has the smaller ``key``.

        The ``count`` in ``group_sizes_df`` is an upper bound on each group's size.
        """
        # Groups are subsets of baskets, so a group can exceed the block size only if a basket does.
        if self._has_large:
            members_df = join_lookup(
                members_df,
                group_sizes_df.filter(col("count") > self._block_size),
                group_columns,
            )
            num_blocks = ceil(coalesce("count", lit(1)) / self._block_size)
        else:
            num_blocks = lit(1)
        replicated_df = (
            members_df.withColumn("own", pmod(xxhash64(key), num_blocks))
            .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
            .withColumn(
                "cell", least("own", "other") * num_blocks + greatest("own", "other")
            )
            .withColumn("home", col("own") == col("other"))
        )
        partitioned_df = repartition_by_keys(
            replicated_df.drop("count", "other"), *group_columns, "cell"
        )
        pairs_df = partitioned_df.alias("first").join(
            partitioned_df.alias("second").hint("merge"), [*group_columns, "cell"]
        )
        # Same-block pairs match in every cell of that block; keep only the diagonal cell to avoid duplicates.
        return pairs_df.filter(
            f"first.{key} < second.{key} AND (first.own != second.own OR first.home AND second.home)"
        )
