"""Iterative graph algorithms built on joins and aggregations. Each iteration is materialized to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit

from starhouse.operators.frames import union_all
from starhouse.operators.joins import join_lookup
from starhouse.sources.scratch import materialize

# A generous upper bound: PageRank typically converges in one or two dozen iterations.
_MAX_ITERATIONS = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to the smallest node of its ``component``.

    The smallest node itself is omitted from the output. In each iteration, a node's parent is its
    smallest neighbour. The edge to the parent is redirected to the grandparent, and every other edge
    is replaced by one between the parents of its endpoints, so a chain of n nodes converges in about
    log n iterations. This is the connect, shortcut and alter scheme of Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components".
    """
    next_edges = edges.toDF("a", "b").withColumn("moved", lit(True))
    while True:
        edges = materialize(
            next_edges.filter("a != b")
            .groupBy(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
            .agg(bool_or("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")
        parents = edges.groupBy("high").agg(F.min("low"))
        with_parents = join_lookup(edges, parents.toDF("high", "high_parent"), "high")
        with_parents = join_lookup(
            with_parents, parents.toDF("low", "low_parent"), "low", keys_like=edges
        )
        next_edges = with_parents.selectExpr(
            "if(low = high_parent, high, high_parent) AS a",
            "coalesce(low_parent, low) AS b",
            "low != high_parent OR low_parent IS NOT NULL AS moved",
        )


def pagerank(
    cliques: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-4,
    links: DataFrame | None = None,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in an undirected weighted graph. Scores sum to 1.

    ``cliques`` has columns ``clique`` and ``node``. Each clique has at least two nodes and represents a
    unit-weight edge between every pair of them. The pairs are never expanded, so an iteration is linear
    in the number of membership rows, although it does shuffle them. ``links`` adds edges with a
    ``weight`` between ``node`` and ``mate``, listed in both directions. If ``links`` is sorted by node and
    one value per node can be broadcast, it adds only about one shuffled row per node per iteration.
    Both inputs are read in every iteration, so materialize them first.

    Expressed as score per unit of weight, the linear system is symmetric positive definite, so the
    conjugate gradient method solves it in far fewer iterations than power iteration. The solver stops
    once no residual exceeds ``tolerance`` times the teleport term, which bounds the relative error
    of every score by twice the tolerance.
    """
    clique_sizes = cliques.groupBy("clique").agg(count("*").alias("size"))
    weights = join_lookup(cliques, clique_sizes, "clique").selectExpr(
        "node", "1 AS cliques", "size - 1 AS weight"
    )
    if links is not None:
        weights = weights.union(links.selectExpr("node", "0 AS cliques", "weight"))
    nodes = weights.groupBy("node").agg(
        F.sum("cliques").alias("cliques"), F.sum("weight").alias("strength")
    )
    has_only_links = links is not None and cliques.isEmpty()

    def sum_neighbour_values(values: DataFrame) -> DataFrame:
        """Sum the weighted ``value`` of each node's linked neighbours and clique members, itself included."""
        messages = []
        if not has_only_links:
            totals = (
                join_lookup(cliques, values, "node")
                .groupBy("clique")
                .agg(F.sum("value").alias("total"))
            )
            messages.append(
                join_lookup(cliques, totals, "clique").select("node", "total")
            )
        if links is not None:
            messages.append(
                join_lookup(links, values, {"node": "mate"}).selectExpr(
                    "node", "weight * value AS total"
                )
            )
        return union_all(messages).groupBy("node").agg(F.sum("total").alias("total"))

    # The teleport term is scaled to 1. ``share`` is the current solution, ``heading`` is the search
    # direction, and ``image`` is the matrix-vector product of the system matrix and that direction.
    state = materialize(nodes).selectExpr(
        "node",
        "cliques",
        "strength",
        "0D AS share",
        "1D AS residual",
        "1 / strength AS heading",
    )
    strength, solution, residual, direction, matvec = map(
        col, ("strength", "share", "residual", "heading", "image")
    )
    for _ in range(_MAX_ITERATIONS):
        with_totals = state.join(
            sum_neighbour_values(state.select("node", direction.alias("value"))), "node"
        )
        inflow = col("total") - col("cliques") * direction
        state = materialize(
            with_totals.withColumn(
                "image", strength * direction - damping * inflow
            ).drop("total")
        )
        stats = state.selectExpr(
            "max(abs(residual)) AS worst",
            "sum(share * strength) AS score",
            "sum(heading * image) AS curvature",
            "sum(residual * residual / strength) AS residuals",
            "sum(residual * image / strength) AS mixed",
            "sum(image * image / strength) AS images",
        ).first()
        if stats.worst is None or stats.worst <= tolerance:
            return state.select(
                "node", (solution * strength / lit(stats.score)).alias("score")
            )
        alpha = stats.residuals / stats.curvature
        beta = 1 - alpha * (2 * stats.mixed - alpha * stats.images) / stats.residuals
        state = (
            state.withColumns(
                {
                    "share": solution + alpha * direction,
                    "residual": residual - alpha * matvec,
                }
            )
            .withColumn("heading", residual / strength + beta * direction)
            .drop("image")
        )
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_ITERATIONS} passes"
    )
