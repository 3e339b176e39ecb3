"""Build a graph index over the valid rows of a table of ``vec_id`` and ``embedding``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from dialtone.llm.frames import hash_range_bucket, salted_lookup_join, with_prefix_sum
from dialtone.llm.neighbours.descent import run_nn_descent
from dialtone.operators.ranking import top_n_per_group
from dialtone.session import materialize_table


@dataclass(frozen=True)
class GraphIndex:
    """Tables keyed by ``node``: its ``vector`` and ``digest``, member ``vec_id``, and ``links``.

    Rows with identical vectors share one node, so duplicates cannot fill up a neighbour list.
    """

    nodes: DataFrame
    members: DataFrame
    links: DataFrame
    size: int
    dimensions: int
    degree: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``vector`` of each valid row.

    A valid row has a non-null id and a non-zero vector with only finite components. Rows are
    deduplicated by id, keeping the lexicographically greatest vector.
    """
    is_float32 = df.select("embedding").schema[0].dataType.elementType == FloatType()
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return df.filter(is_valid).groupBy(vec_id).agg(F.max(vector).alias("vector"))


def resize_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Zero-pad or truncate each ``vector`` to ``dimensions``, and add its hash as ``digest``."""
    padding = F.array_repeat(F.lit(0).cast("float"), dimensions - F.size("vector"))
    as_double = F.col("vector").cast("array<double>")
    digest = F.struct(
        F.xxhash64(as_double).alias("high"),
        F.xxhash64(F.lit(1), as_double).alias("low"),
    )
    vector = F.slice(F.concat("vector", padding), 1, dimensions)
    return vectors.withColumn("vector", vector).withColumn("digest", digest)


def build_index(
    df: DataFrame,
    degree: int = 32,
    convergence_threshold: float = 0.1,
    max_passes: int = 20,
) -> GraphIndex:
    """Index the vectors that pass :func:`filter_valid_vectors`.

    See :func:`~dialtone.llm.neighbours.descent.run_nn_descent` for how the graph is built.
    """
    vectors = materialize_table(filter_valid_vectors(df))
    dimensions = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    vectors = resize_vectors(vectors, dimensions)
    numbered_vectors = with_prefix_sum(
        vectors.select("digest", "vector").dropDuplicates(["digest"]),
        "node",
        key=F.lit(0),
        stretch=hash_range_bucket(df.sparkSession, "digest.high"),
        order=["digest"],
    )
    nodes = materialize_table(numbered_vectors)
    num_nodes = nodes.count()
    members = salted_lookup_join(
        vectors.drop("vector"), nodes.drop("vector"), "digest", F.col("vec_id")
    )
    graph = run_nn_descent(
        nodes.drop("digest"),
        num_nodes,
        dimensions,
        degree,
        convergence_threshold,
        max_passes,
    )
    links = materialize_table(_build_search_links(graph, num_nodes, degree))
    return GraphIndex(
        nodes, members.select("node", "vec_id"), links, num_nodes, dimensions, degree
    )


def _build_search_links(graph: DataFrame, num_nodes: int, degree: int) -> DataFrame:
    """Link each node to itself, its neighbours, its top reverse neighbours and the next node id.

    Node ids follow hash order, so the last link is a random long-range edge that also makes every
    node reachable.
    """

    def build_outgoing_links(node: Column) -> Column:
        return F.concat(
            F.array(node, (node + 1) % max(num_nodes, 1)), "neighbours.node"
        )

    edges = graph.select(F.col("node").alias("source"), F.inline("neighbours"))
    top_incoming = top_n_per_group(edges, ["node"], [F.desc("score"), "source"], degree)
    incoming = top_incoming.groupBy("node").agg(
        F.collect_list("source").alias("incoming")
    )
    links = F.array_union(
        build_outgoing_links(F.col("node")), F.coalesce("incoming", F.array())
    )
    return graph.join(incoming, "node", "left").select("node", links.alias("links"))
