"""Detect near-duplicate documents using SimHash and deletion-variant signatures.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance ``d`` has a
segment that differs by at most one bit. Each segment value is indexed once per bit, with that bit
as a wildcard, so values one bit apart match in an equi-join. Fingerprints with equal or matched
values are verified in tiles of bounded size, which emit a spanning forest instead of every edge.

Duplicate fingerprints are indexed once, and each signature maps to at most two segment values, so
large duplicate groups do not cause join key skew.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.llm.frames import (
    document_identity,
    pack_rows,
    text_or_empty,
    unpack_rows,
    with_group_totals,
    salted_lookup_join,
)
from dialtone.llm.workers import ship_library, split_text
from dialtone.operators.components import connected_components
from dialtone.operators.skew import shuffle_partition_count
from dialtone.session import materialize_table

_BITS = 64
_HASH_SEED = 42
_CHUNK_CHARACTERS = 1 << 18
_MAX_PENDING_LINKS = 1 << 20
_LINK_SCHEMA = "a long, b long"


def compute_simhash(text: str, shingle_words: int) -> int:
    """Compute a text's unsigned SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, num_shingles, words = np.zeros(_BITS, np.int64), 0, []
    for chunk in split_text(text, _CHUNK_CHARACTERS):
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + chunk.encode().lower().split()
        )
        shingles = map(
            b" ".join, zip(*[words[offset:] for offset in range(shingle_words)])
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), _HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents by ``text`` SimHash; return ``doc_id``, ``fingerprint`` and ``component_id``.

    The fingerprint is a signed long. Rows are linked if their fingerprints differ in at most
    ``max_distance`` bits, and each connected component is identified by its smallest id. Null and
    empty texts have fingerprint 0 and are linked as usual. Duplicate rows are preserved, a
    component with only null ids has a null ``component_id``, and empty input produces empty output.
    """
    df = _with_group_representative(docs, shingle_words, max_distance)
    component_id = F.col("first.doc_id").alias("component_id")
    return df.select("identity.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from :func:`group_near_duplicates`, choosing the lowest id."""
    df = _with_group_representative(docs, shingle_words, max_distance)
    representatives = (
        df.filter(F.col("identity") == F.col("first")).select("identity").distinct()
    )
    matched = pack_rows(docs, identity=document_identity()).join(
        representatives, "identity", "left_semi"
    )
    return unpack_rows(matched.dropDuplicates(["identity"]))


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    ship_library(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        unsigned = [compute_simhash(text.as_py(), shingle_words) for text in texts]
        return pa.array(np.array(unsigned, np.uint64).view(np.int64))

    fingerprint = simhash_udf(text_or_empty()).alias("fingerprint")
    df = materialize_table(
        docs.select(document_identity().alias("identity"), fingerprint)
    )
    roots = connected_components(find_spanning_links(df, max_distance))
    salt = F.col("identity")
    df = salted_lookup_join(
        df, roots.withColumnRenamed("node", "fingerprint"), "fingerprint", salt
    )
    df = df.withColumn("root", F.coalesce("root", "fingerprint"))
    return with_group_totals(df, "root", salt, first=(F.min, F.col("identity")))


def find_spanning_links(
    df: DataFrame, max_distance: int, cell_size: int = 1024
) -> DataFrame:
    """Return ``fingerprint`` pairs with the same components as all pairs within ``max_distance``.

    Fingerprints that share a segment value are hashed into cells of about ``cell_size``, so each
    tile (a pair of cells) can be verified by a separate task.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"The distance must be from 0 to {_BITS - 1} bits.")
    ship_library(df.sparkSession)
    num_segments = max_distance // 2 + 1
    entries = (
        df.select("fingerprint")
        .distinct()
        .select("*", F.inline(_segments(num_segments)))
    )
    values = materialize_table(
        entries.groupBy("segment", "value").agg(
            F.ceil(F.count("*") / cell_size).alias("cells"),
            F.when(F.count("*") == 1, F.min("fingerprint")).alias("only"),
        )
    )
    cells = (
        entries.join(values, ["segment", "value"])
        .groupBy(
            "segment", "value", F.pmod(F.xxhash64("fingerprint"), "cells").alias("cell")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def join_cells(pairs: DataFrame, side: str, first_cell: Column) -> DataFrame:
        aliases = {name: f"{side}_{name}" for name in ("value", "cell", "members")}
        cell_index = F.explode(F.sequence(first_cell, F.col(f"{side}_cells") - 1))
        return pairs.withColumn(aliases["cell"], cell_index).join(
            cells.withColumnsRenamed(aliases),
            ["segment", aliases["value"], aliases["cell"]],
        )

    same_value = F.col("a_value") == F.col("b_value")
    tiles = join_cells(
        _find_candidate_segment_pairs(values, num_segments, max_distance), "a", F.lit(0)
    )
    tiles = join_cells(tiles, "b", F.when(same_value, F.col("a_cell")).otherwise(0))
    verify = partial(_verify_tiles, max_distance)
    # A retried task may produce a different forest, so materialize the result before shuffling.
    return materialize_table(
        tiles.select("a_members", "b_members").mapInArrow(verify, _LINK_SCHEMA)
    )


def _segments(count: int) -> Column:
    """Split a fingerprint into segments. Segment ``s`` has bits ``s``, ``s + count`` and so on."""

    def extract_segment(index: int) -> Column:
        mask = np.uint64(sum(1 << bit for bit in range(index, _BITS, count))).view(
            np.int64
        )
        value = F.col("fingerprint").bitwiseAND(F.lit(int(mask)).cast("long"))
        return F.struct(F.lit(index).alias("segment"), value.alias("value"))

    return F.array(*map(extract_segment, range(count)))


def _find_candidate_segment_pairs(
    values: DataFrame, num_segments: int, max_distance: int
) -> DataFrame:
    """Find candidate pairs of segment values ``a`` and ``b`` that differ by at most one bit."""
    wildcard = F.explode(F.sequence("segment", F.lit(_BITS - 1), F.lit(num_segments)))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("wildcard"))
    variants = (
        values.repartition(shuffle_partition_count(values.sparkSession), "value")
        .withColumn("wildcard", wildcard)
        .withColumn("variant", F.col("value").bitwiseOR(bit))
    )

    def prefix_columns(side: str) -> list[Column]:
        return [
            F.col(column).alias(f"{side}_{column}")
            for column in ("value", "cells", "only")
        ]

    join_keys = ["segment", "wildcard", "variant"]
    bit_is_set = F.col("variant") == F.col("value")
    one_bit_pairs = (
        variants.filter(~bit_is_set)
        .select(*join_keys, *prefix_columns("a"))
        .join(
            variants.filter(bit_is_set).select(*join_keys, *prefix_columns("b")),
            join_keys,
        )
        # Pairs of singleton fingerprints are mostly false positives, so verify them inline.
        .filter(
            F.coalesce(
                F.expr("bit_count(a_only ^ b_only)") <= max_distance, F.lit(True)
            )
        )
    )
    equal_pairs = values.filter(F.col("only").isNull()).select(
        "segment", *prefix_columns("a"), *prefix_columns("b")
    )
    return equal_pairs.unionByName(one_bit_pairs.select(equal_pairs.columns))


def _verify_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    links, num_pending = [], 0
    for batch in batches:
        for left, right in zip(
            *[side.to_numpy(zero_copy_only=False) for side in batch.columns]
        ):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(distances <= max_distance)
            if len(left_indices):
                links.append(np.stack([left[left_indices], right[right_indices]]))
                num_pending += len(left_indices)
            if num_pending > _MAX_PENDING_LINKS:
                yield _spanning_forest(np.hstack(links))
                links, num_pending = [], 0
    if links:
        yield _spanning_forest(np.hstack(links))


def _spanning_forest(links: np.ndarray) -> pa.RecordBatch:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, edges = np.unique(links, return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[parent[is_non_root]]})
