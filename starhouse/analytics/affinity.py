"""Market basket analysis. Each order is treated as a set of distinct product numbers."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size

from starhouse.functions.text import normalize_text
from starhouse.operators.baskets import BLOCK_SIZE, BasketIndex
from starhouse.operators.graphs import pagerank
from starhouse.operators.joins import join_lookup
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.schemas import SALES


def product_pairs(spark: SparkSession, location: str, min_orders: int = 5) -> DataFrame:
    """Return product pairs in at least ``min_orders`` orders. Lift above 1 indicates a positive association."""
    baskets = _load_order_baskets(spark, location)
    pairs = baskets.frequent_sets(min_orders, max_size=2).selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS orders_both"
    )
    pair_stats = pairs
    item_counts = baskets.items.select("item", "baskets")
    for side in "ab":
        pair_stats = join_lookup(
            pair_stats,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
            pairs,
        )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pair_stats.withColumn(
        "lift", col("orders_both").cast("double") * baskets.count / lift_denominator
    )


def frequent_product_sets(
    spark: SparkSession,
    location: str,
    max_size: int = 4,
    min_orders: int = 5,
    one_order_in: int = 10_000,
) -> DataFrame:
    """Return bundle candidates: itemsets in at least ``min_orders`` orders with support >= ``1 / one_order_in``."""
    baskets = _load_order_baskets(spark, location)
    itemsets = baskets.frequent_sets(
        max(min_orders, ceil(baskets.count / one_order_in)), max_size
    )
    return itemsets.select(
        *(
            get("items", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
    )


def product_copurchase_rank(
    spark: SparkSession, location: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each product's PageRank and neighbour count in the co-purchase graph."""
    baskets = _load_order_baskets(spark, location, block_size)
    ranked = baskets.neighbours().join(
        pagerank(baskets.cliques, links=baskets.links), "node"
    )
    return ranked.selectExpr("item AS product_number", "neighbours", "score")


def _load_order_baskets(
    spark: SparkSession, location: str, block_size: int = BLOCK_SIZE
) -> BasketIndex:
    order_lines = Warehouse.open(spark, location).silver(SALES)
    return BasketIndex(
        order_lines.select(
            normalize_text("sls_ord_num").alias("basket"),
            normalize_text("sls_prd_key").alias("item"),
        ),
        block_size,
    )
