"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a chain of n nodes converges in about log2(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.operators.ordered import least, ordered_groups
from dialtone.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the connected components of a graph given as two columns of node ids.

    Returns ``node`` and ``root``, the minimum id in its component, for every node that is not
    itself a root.
    """
    id_cols = edge_list.columns
    edges = _settle(
        edge_list.select(
            F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("other")
        )
    )
    num_edges = edges.count()
    while not _is_star_forest(edges):
        edges = _settle(_large_star(edges, num_edges))
        edges = _settle(_small_star(edges, num_edges))
    return edges.select("node", F.col("other").alias("root"))


def _settle(edges: DataFrame) -> DataFrame:
    """Deduplicate and materialize the edges where ``node`` is greater than ``other``."""
    return materialize(edges.filter(F.col("node") > F.col("other")).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame, num_edges: int) -> DataFrame:
    """Add ``lowest``: the node's minimum neighbour, or null on the edge to that neighbour."""
    neighbours = ordered_groups(edges, ["node"], ["other"], num_edges)
    return neighbours.before(lowest=least(F.col("other"))).rows


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges), 2 * num_edges)
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "lowest").alias("other"))
    )


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, num_edges).select(
        F.when(F.col("lowest").isNull(), F.col("node"))
        .otherwise(F.col("other"))
        .alias("node"),
        F.coalesce("lowest", "other").alias("other"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    is_unconverged = (F.count("*") > 1) & F.bool_or(F.col("other") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
