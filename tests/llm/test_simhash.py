import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from dialtone.llm.queries import near_duplicates
from dialtone.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    group_near_duplicates,
    find_spanning_links,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import frame, collect_tuples

BASE_TEXT = prose(900, "base")
DOCS = [
    *[(n, f"{BASE_TEXT} ending{n}") for n in range(10, 60)],
    *[(n, prose(50, n)) for n in range(60, 90)],
    (60, prose(50, 60)),
    (61, "another text under a used id"),
    (None, BASE_TEXT.upper()),
    (None, "a text without any id"),
    (3, None),
    (4, ""),
    (5, " \t\n"),
    (6, prose(60_000, "long")),
]


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def reference_components(fingerprints, max_distance: int) -> dict:
    nodes = set(fingerprints)
    edges = [
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(nodes, edges)


def reference_groups(docs) -> list[tuple]:
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    roots = reference_components([fingerprint for _, fingerprint in rows], 4)
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(row for row in rows if row[0] is not None):
        min_doc_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in rows
    ]


@given(st.text("aBÉé \t\n\x0b\x1c\x85\xa0😀", max_size=40), st.integers(1, 5))
def test_simhash_matches_reference(text, shingle_size):
    assert compute_simhash(text, shingle_size) == reference_fingerprint(
        text, shingle_size
    )


@pytest.mark.parametrize(
    "distance, cell_size", [(0, 1024), (3, 1024), (4, 5), (7, 1024)]
)
def test_spanning_links_yield_same_components_as_all_pairs(spark, distance, cell_size):
    rng = random.Random(distance)
    unsigned = [rng.getrandbits(64) for _ in range(40)] + [0, 2**63, 2**64 - 1]
    for n in range(700):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 2))
        )
        unsigned.append(
            (unsigned[0] if n % 3 == 0 else rng.choice(unsigned)) ^ flip_mask
        )
    signed = np.array(unsigned, np.uint64).view(np.int64).tolist()
    df = frame(spark, zip(signed), "fingerprint long")
    edges = collect_tuples(find_spanning_links(df, distance, cell_size))
    assert find_connected_components(signed, edges) == reference_components(
        signed, distance
    )


def test_dense_component_yields_sparse_spanning_links(spark):
    df = spark.range(2048).toDF("fingerprint")
    edges = collect_tuples(find_spanning_links(df, 4))
    assert len(edges) < 10 * 2048 and set(
        find_connected_components(range(2048), edges).values()
    ) == {0}


def test_groups_match_brute_force_on_edge_cases(spark, like_a_cluster):
    rows = group_near_duplicates(
        with_clashing_columns(documents(spark, DOCS))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert Counter(actual) == Counter(reference_groups(DOCS))


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_clashing_columns(documents(spark, DOCS))
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in rows) == Counter(
        [10, *range(60, 90), 61, None, 3, 6]
    )
    assert_clashing_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_data):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_rows(medium_data, "documents")
    ]
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in reference_groups(docs)
    ]
    assert sorted(collect_tuples(near_duplicates(spark, medium_data))) == sorted(
        expected
    )
