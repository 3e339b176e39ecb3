"""Build an approximate k-NN graph with NN-descent (Dong et al., 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour too. The graph is
initialised randomly. In each pass, every node's neighbours and a sample of its reverse neighbours
are joined to their vectors and compared pairwise. Each node then keeps the highest-scoring of its
existing edges and new candidates. Pairs in which neither edge is new produce no candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.llm.neighbours.iteration import (
    IterationCheckpointer,
    block_count,
    fetch_block_nodes,
    apply_per_block,
    prompt_shuffle_cleanup,
)
from dialtone.llm.workers import (
    to_list_array,
    to_matrix,
    positions_within_runs,
    ship_library,
)
from dialtone.operators.ranking import top_n_per_group

# An edge is encoded as 2 * target node, plus 1 if it is new. Primitive arrays pass through
# Arrow and shuffles several times faster than arrays of structs.
_GRAPH_SCHEMA = "node long, edges array<long>, scores array<double>"

# Each neighbourhood emits only the top few candidates for each of its members.
_CANDIDATES_PER_MEMBER = 6
_NEIGHBOURHOODS_PER_BATCH = 32


def run_nn_descent(
    nodes: DataFrame,
    num_nodes: int,
    dimensions: int,
    degree: int,
    settled: float,
    max_passes: int,
) -> DataFrame:
    """Return the top ``degree`` ``neighbours`` found for each ``node``, with scores, best first.

    ``nodes`` has a ``vector`` for each ``node`` from 0 to ``num_nodes - 1``. ``settled`` is the
    convergence threshold: iteration stops once a pass updates at most that fraction of all edges.
    """
    spark = nodes.sparkSession
    ship_library(spark)
    block = (
        F.col("node") % block_count(spark, num_nodes * 2 * degree, dimensions)
    ).alias("block")
    checkpointer = IterationCheckpointer()
    graph = _init_random_graph(nodes, num_nodes, degree)
    with prompt_shuffle_cleanup(spark):
        for pass_index in range(max_passes):
            neighbourhoods = _build_neighbourhoods(graph, degree, pass_index).select(
                "*", block
            )
            threshold = F.coalesce(F.get("scores", degree - 1), F.lit(float("-inf")))
            members = nodes.join(
                graph.select("node", threshold.alias("to_beat")), "node"
            )
            block_nodes = fetch_block_nodes(
                neighbourhoods, F.transform("edges", _edge_target), members
            )
            candidates = apply_per_block(
                neighbourhoods,
                block_nodes,
                partial(_local_join, degree=degree),
                _GRAPH_SCHEMA,
            )
            old_edges = F.transform("edges", lambda edge: 2 * _edge_target(edge))
            edges = (
                graph.withColumn("edges", old_edges)
                .union(candidates)
                .select("*", block)
            )
            graph = checkpointer.store(
                edges.groupBy("block").applyInArrow(
                    lambda edges: _merge(edges, degree), _GRAPH_SCHEMA
                )
            )
            num_new_edges = F.size(F.filter("edges", lambda edge: edge % 2 == 1))
            if (
                graph.agg(F.sum(num_new_edges)).first()[0] or 0
            ) <= settled * num_nodes * degree:
                break

    def build_neighbour(edge: Column, score: Column) -> Column:
        return F.struct(_edge_target(edge).alias("node"), score.alias("score"))

    return graph.select(
        "node", F.zip_with("edges", "scores", build_neighbour).alias("neighbours")
    )


def _edge_target(edge: Column) -> Column:
    return F.shiftright(edge, 1)


def _init_random_graph(nodes: DataFrame, num_nodes: int, degree: int) -> DataFrame:
    def sample_edge(sample_index: Column) -> Column:
        return (
            2 * F.pmod(F.xxhash64("node", sample_index), F.lit(max(num_nodes, 1))) + 1
        )

    edges = F.transform(F.sequence(F.lit(1), F.lit(degree)), sample_edge).alias("edges")
    scores = F.array_repeat(F.lit(float("-inf")), degree).alias("scores")
    return (
        nodes.sparkSession.range(num_nodes).toDF("node").select("node", edges, scores)
    )


def _build_neighbourhoods(graph: DataFrame, degree: int, seed: int) -> DataFrame:
    """Return two ``edges`` rows per node: outgoing plus a self-loop, and sampled reverse edges."""
    edge = F.col("edge")
    reverse_edges = graph.select(
        F.col("node").alias("source"), F.explode("edges").alias("edge")
    ).select(
        _edge_target(edge).alias("node"), (2 * F.col("source") + edge % 2).alias("edge")
    )
    sort_key = F.xxhash64(F.lit(seed), _edge_target(edge), "node")
    sampled = top_n_per_group(reverse_edges, ["node"], [sort_key], degree)
    outgoing = F.array_append("edges", 2 * F.col("node")).alias("edges")
    return graph.select("node", outgoing).union(
        sampled.groupBy("node").agg(F.collect_list(edge))
    )


def _flatten_edges(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the source node, target node and is-new flag of each edge."""
    edge_lists = table["edges"].combine_chunks()
    edges = edge_lists.flatten().to_numpy()
    sources = table["node"].to_numpy().repeat(edge_lists.value_lengths().to_numpy())
    return sources, edges >> 1, edges & 1 > 0


def _local_join(hoods: pa.Table, members: pa.Table, degree: int) -> pa.Table:
    """Compare the members of each neighbourhood in a block and return their top candidate edges."""
    members = members.sort_by("node")
    ids = members["node"].to_numpy()
    vectors = to_matrix(members["vector"])
    member_matrix, is_new = _build_member_matrix(hoods, ids)
    thresholds = np.where(
        member_matrix < 0, np.inf, members["to_beat"].to_numpy()[member_matrix]
    )

    # Batch neighbourhoods of similar size to minimise comparisons wasted on padding.
    sizes = (member_matrix >= 0).sum(axis=1)
    candidates = []
    by_size = sizes.argsort()
    for start in range(0, len(member_matrix), _NEIGHBOURHOODS_PER_BATCH):
        rows = by_size[start : start + _NEIGHBOURHOODS_PER_BATCH]
        batch = rows, slice(sizes[rows[-1]])
        candidates.append(
            _generate_candidates(
                vectors, member_matrix[batch], is_new[batch], thresholds[batch]
            )
        )
    sources, targets, scores = map(np.concatenate, zip(*candidates))
    return _select_top_edges(
        ids, sources, targets, scores, np.ones(len(scores), bool), degree
    )


def _generate_candidates(
    vectors: np.ndarray,
    member_matrix: np.ndarray,
    is_new: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sources, targets and scores of candidate edges for a batch of neighbourhoods."""
    width = member_matrix.shape[1]
    member_vectors = vectors[member_matrix].astype(np.float64)
    scores = member_vectors @ member_vectors.transpose(0, 2, 1)
    eligible = (is_new[:, :, None] | is_new[:, None]) & (member_matrix >= 0)[:, None]
    eligible &= (scores > thresholds[:, :, None]) & ~np.eye(width, dtype=bool)

    source_rows = np.flatnonzero(eligible.any(axis=2))
    scores = scores.reshape(-1, width)[source_rows]
    eligible = eligible.reshape(-1, width)[source_rows]
    cutoff_index = max(0, width - _CANDIDATES_PER_MEMBER)
    eligible &= (
        scores >= np.sort(np.where(eligible, scores, -np.inf))[:, cutoff_index, None]
    )
    row, target_pos = np.divmod(np.flatnonzero(eligible), width)
    neighbourhood, source_pos = np.divmod(source_rows[row], width)
    return (
        member_matrix[neighbourhood, source_pos],
        member_matrix[neighbourhood, target_pos],
        scores[row, target_pos],
    )


def _find_indices(ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the index of each of ``nodes`` in ``ids``."""
    return pc.index_in(nodes, pa.array(ids)).to_numpy().astype(np.int64)


def _build_member_matrix(
    hoods: pa.Table, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of indices into ``ids`` per neighbourhood, padded with -1, and is-new flags."""
    centres, members, edge_is_new = _flatten_edges(hoods)
    pair_keys, inverse = np.unique(
        _find_indices(ids, centres) * len(ids) + _find_indices(ids, members),
        return_inverse=True,
    )
    sizes = np.unique(pair_keys // len(ids), return_counts=True)[1]
    is_member = np.arange(sizes.max()) < sizes[:, None]
    member_matrix = np.full(is_member.shape, -1, np.int32)
    is_new = np.zeros_like(is_member)
    member_matrix[is_member], is_new[is_member] = (
        pair_keys % len(ids),
        np.bincount(inverse, edge_is_new) > 0,
    )
    return member_matrix, is_new


def _merge(edges: pa.Table, degree: int) -> pa.Table:
    sources, targets, is_new = _flatten_edges(edges)
    scores = edges["scores"].combine_chunks().flatten().to_numpy()
    ids = np.sort(pc.unique(np.concatenate([sources, targets])).to_numpy())
    return _select_top_edges(
        ids,
        _find_indices(ids, sources),
        _find_indices(ids, targets),
        scores,
        is_new,
        degree,
    )


def _select_top_edges(
    ids: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    scores: np.ndarray,
    is_new: np.ndarray,
    degree: int,
) -> pa.Table:
    """Deduplicate edges and return the top ``degree`` per source node as graph rows.

    ``sources`` and ``targets`` are indices into ``ids``.
    """
    pair_keys = sources.astype(np.int64) * len(ids) + targets
    by_pair = pair_keys.argsort()
    group_starts = np.flatnonzero(np.diff(pair_keys[by_pair], prepend=-1))
    sources = sources[by_pair[group_starts]].astype(np.int64)
    targets = targets[by_pair[group_starts]]
    scores = np.maximum.reduceat(scores[by_pair], group_starts)
    is_new = np.logical_and.reduceat(is_new[by_pair], group_starts)

    by_score = (-scores).argsort()
    num_edges = len(scores)
    ranked = by_score[
        np.sort(sources[by_score] * num_edges + np.arange(num_edges)) % num_edges
    ]
    unique_sources, sizes = np.unique(sources, return_counts=True)
    top_indices = ranked[positions_within_runs(sizes) < degree]
    out_degrees = sizes.clip(max=degree)
    edges = to_list_array(
        2 * ids[targets[top_indices]] + is_new[top_indices], out_degrees
    )
    return pa.table(
        {
            "node": ids[unique_sources],
            "edges": edges,
            "scores": to_list_array(scores[top_indices], out_degrees),
        }
    )
