"""Batched greedy beam search on a neighbour graph.

Each query keeps a beam of the highest-scoring nodes seen so far. Each hop expands the best
unexpanded nodes by joining them to their links, scoring the linked nodes' vectors and merging the
results into the beam. A query finishes once every node in its beam has been expanded.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.llm.frames import salted_lookup_join
from dialtone.llm.neighbours.index import (
    GraphIndex,
    resize_vectors,
    filter_valid_vectors,
)
from dialtone.llm.neighbours.iteration import (
    block_count,
    fetch_block_nodes,
    apply_per_block,
    prompt_shuffle_cleanup,
)
from dialtone.llm.workers import to_matrix, ship_library
from dialtone.operators.ranking import top_n_per_group
from dialtone.session import materialize_table

_SEARCH_STATE_SCHEMA = pa.schema(
    {
        "beam": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
        "left": pa.list_(pa.bool_()),
        "frontier": pa.list_(pa.int64()),
    }
)


def find_nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 160,
    hop_nodes: int = 48,
) -> DataFrame:
    """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding``, and is filtered by ``filter_valid_vectors``. The
    score is the inner product in double precision; ties go to the smaller id. A query never matches
    the row with its own id, and matches all others if there are at most ``k``. Empty input returns
    no rows. A larger ``beam_width`` improves recall, and a larger ``hop_nodes`` needs fewer hops.
    """
    spark = queries.sparkSession
    ship_library(spark)
    beam_width = max(beam_width, k + 1)
    queries = materialize_table(
        resize_vectors(filter_valid_vectors(queries), index.dimensions)
    )
    active = _starts(index, queries, hop_nodes)
    finished = []
    with prompt_shuffle_cleanup(spark):
        while True:
            state = materialize_table(active)
            finished.append(state.filter(F.size("frontier") == 0))
            active = state.filter(F.size("frontier") > 0)
            if not (num_active := active.count()):
                break
            num_blocks = block_count(
                spark, num_active * hop_nodes * 2 * index.degree, index.dimensions
            )
            active = _run_hop(index, active, num_blocks, beam_width, hop_nodes)
    return _rank_results(
        index, queries, reduce(lambda acc, df: acc.union(df), finished), k
    )


def _starts(index: GraphIndex, queries: DataFrame, num_entry_points: int) -> DataFrame:
    """Initialise the search state for each distinct query vector.

    The entry points are random nodes, plus the vector's own node if it is in the index.
    """

    def sample_entry_point(sample_index: Column) -> Column:
        return F.pmod(
            F.xxhash64("digest", sample_index), F.nullif(F.lit(index.size), F.lit(0))
        )

    entry_points = F.array_append(
        F.transform(F.sequence(F.lit(1), F.lit(num_entry_points)), sample_entry_point),
        F.col("node"),
    )
    state_types = {
        "beam": "array<long>",
        "scores": "array<double>",
        "left": "array<boolean>",
    }
    return (
        queries.select("digest", "vector")
        .dropDuplicates(["digest"])
        .join(index.nodes.select("digest", "node"), "digest", "left")
        .withColumns(
            {name: F.array().cast(data_type) for name, data_type in state_types.items()}
        )
        .withColumn("frontier", F.array_distinct(F.array_compact(entry_points)))
        .drop("node")
    )


def _run_hop(
    index: GraphIndex,
    state: DataFrame,
    num_blocks: int,
    beam_width: int,
    hop_nodes: int,
) -> DataFrame:
    requests = state.withColumn("block", F.pmod("digest.low", F.lit(num_blocks)))
    links = fetch_block_nodes(requests, F.col("frontier"), index.links)
    vectors = fetch_block_nodes(
        links, F.col("links"), index.nodes.select("node", "vector")
    )
    block_nodes = links.unionByName(vectors, allowMissingColumns=True)
    return apply_per_block(
        requests,
        block_nodes,
        partial(_advance_beams, width=beam_width, hop_nodes=hop_nodes),
        state.schema,
    )


def _advance_beams(
    state: pa.Table, found: pa.Table, width: int, hop_nodes: int
) -> pa.Table:
    """Advance each query in a block by one hop, using the links and vectors in ``found``."""
    vector_rows = found.select(["node", "vector"]).drop_null().sort_by("node")
    ids = vector_rows["node"].to_numpy()
    vectors = to_matrix(vector_rows["vector"])
    link_rows = found.select(["node", "links"]).drop_null()
    link_indices = map(ids.searchsorted, link_rows["links"].to_numpy())
    adjacency = dict(zip(link_rows["node"].to_pylist(), link_indices))

    updated_rows = []
    columns = [state[name].to_numpy() for name in _SEARCH_STATE_SCHEMA.names]
    for query, beam, scores, expanded, frontier in zip(
        to_matrix(state["vector"]), *columns
    ):
        candidates = np.sort(
            np.concatenate([adjacency[node] for node in frontier.tolist()])
        )
        candidates = candidates[
            (np.diff(candidates, prepend=-1) > 0) & ~np.isin(ids[candidates], beam)
        ]
        beam = np.concatenate([beam, ids[candidates]])
        scores = np.concatenate(
            [scores, np.einsum("nd,d->n", vectors[candidates], query, dtype=float)]
        )
        top_indices = np.lexsort([beam, -scores])[:width]
        expanded = np.concatenate([expanded, np.zeros(len(candidates), bool)])[
            top_indices
        ]
        to_expand = np.flatnonzero(~expanded)[:hop_nodes]
        expanded[to_expand] = True
        updated_rows.append(
            (
                beam[top_indices],
                scores[top_indices],
                expanded,
                beam[top_indices][to_expand],
            )
        )
    next_state = pa.table(list(zip(*updated_rows)), _SEARCH_STATE_SCHEMA)
    return next_state.add_column(0, "vector", state["vector"]).add_column(
        0, "digest", state["digest"]
    )


def _rank_results(
    index: GraphIndex, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Map nodes back to rows and rank them, keeping ``k + 1`` until the self-match is removed."""
    hits = beams.select(
        "digest",
        F.get("scores", k).alias("cut"),
        F.inline(F.arrays_zip("beam", "scores")),
    ).toDF("digest", "cut", "node", "score")
    hits = hits.filter(F.col("cut").isNull() | (F.col("score") >= F.col("cut")))
    smallest_ids = top_n_per_group(index.members, ["node"], ["vec_id"], k + 1)
    smallest_ids = smallest_ids.groupBy("node").agg(
        F.collect_list("vec_id").alias("ids")
    )
    ranking = F.sort_array(
        F.collect_list(F.struct((-F.col("score")).alias("distance"), "vec_id"))
    )
    top_hits = (
        salted_lookup_join(hits, smallest_ids, "node", F.col("digest"))
        .withColumn("vec_id", F.explode("ids"))
        .groupBy("digest")
        .agg(F.slice(ranking, 1, k + 1).alias("best"))
    )
    query_keys = queries.select(F.col("vec_id").alias("query_id"), "digest")
    non_self_hits = F.slice(
        F.filter("best", lambda hit: hit.vec_id != F.col("query_id")), 1, k
    )
    return (
        salted_lookup_join(query_keys, top_hits, "digest", F.col("query_id"))
        .select("query_id", F.posexplode(non_self_hits).alias("place", "hit"))
        .select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            "hit.vec_id",
            (-F.col("hit.distance")).alias("score"),
        )
    )
